SELECT seq, n_pages, n_figures FROM processed
