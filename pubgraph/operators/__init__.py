"""DataFrame operators: cleaning, graph construction, storage and analytics."""
