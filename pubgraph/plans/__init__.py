"""Jobs: each function takes a session and the folder holding the input tables.

The folder holds ``paper_records``, ``taxonomy_pages``, ``taxonomy_files`` and
``author_lookups`` as Parquet. Jobs that store tables put them in a fresh folder under
the session's ``spark.checkpoint.dir`` and return the stored result.
"""
