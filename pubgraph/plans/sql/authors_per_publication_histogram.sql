SELECT CAST(n_authors AS INTEGER) AS n_authors, count(*) AS publications
FROM (SELECT p.doi, (SELECT count(*) FROM is_author a WHERE a.doi = p.doi) AS n_authors FROM publications p)
GROUP BY n_authors
