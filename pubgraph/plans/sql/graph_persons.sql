SELECT name, last_name FROM persons
