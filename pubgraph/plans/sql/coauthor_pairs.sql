SELECT name1, last_name1, name2, last_name2, shared FROM coauthor_pairs_all
