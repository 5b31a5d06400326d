SELECT l.lookup_id, c.n IS NOT NULL AS matched, coalesce(c.n, 0) AS publications
FROM author_lookups l
LEFT JOIN (SELECT name, last_name, count(*) AS n FROM is_author GROUP BY name, last_name) c
       ON c.name = l.name AND c.last_name = l.last_name
