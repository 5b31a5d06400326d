SELECT seq, position, doi, name, last_name FROM attachable_authors
