SELECT c.code,
       (SELECT count(*) FROM is_in i WHERE i.code = c.code) AS publications,
       (SELECT count(*) FROM (SELECT DISTINCT a.name, a.last_name
                              FROM is_in i JOIN is_author a ON a.doi = i.doi
                              WHERE i.code = c.code)) AS authors
FROM categories c
WHERE EXISTS (SELECT 1 FROM is_in i WHERE i.code = c.code)
