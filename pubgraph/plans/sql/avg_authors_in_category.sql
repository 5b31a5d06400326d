SELECT i.code, avg(n.n_authors) AS avg_authors
FROM is_in i JOIN (SELECT doi, count(*) AS n_authors FROM is_author GROUP BY doi) n ON n.doi = i.doi
GROUP BY i.code
