SELECT q.name, q.last_name,
       (SELECT count(*) FROM is_author a WHERE a.name = q.name AND a.last_name = q.last_name) AS publications,
       (SELECT count(*) FROM (SELECT name2, last_name2 FROM coauthor_pairs_all
                              WHERE name1 = q.name AND last_name1 = q.last_name
                              UNION SELECT name1, last_name1 FROM coauthor_pairs_all
                              WHERE name2 = q.name AND last_name2 = q.last_name)) AS coauthors,
       (SELECT count(DISTINCT i.code) FROM is_author a JOIN is_in i ON i.doi = a.doi
        WHERE a.name = q.name AND a.last_name = q.last_name) AS categories,
       (SELECT CAST(min(year(p.update_date)) AS INTEGER) FROM is_author a JOIN publications p ON p.doi = a.doi
        WHERE a.name = q.name AND a.last_name = q.last_name) AS first_year,
       (SELECT CAST(max(year(p.update_date)) AS INTEGER) FROM is_author a JOIN publications p ON p.doi = a.doi
        WHERE a.name = q.name AND a.last_name = q.last_name) AS last_year
FROM persons q
