SELECT seq, authors, submitter FROM processed
