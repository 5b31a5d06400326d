SELECT name, last_name, doi FROM submitted
