SELECT name, last_name, doi FROM is_author
