SELECT m.lookup_id, CAST(t.rank AS INTEGER) AS rank, t.category_name, t.publications
FROM matched_lookups m JOIN (
    SELECT name, last_name, category_name, publications,
           row_number() OVER (PARTITION BY name, last_name
                              ORDER BY publications DESC, category_name, code) AS rank
    FROM (SELECT a.name, a.last_name, i.code, c.name AS category_name, count(*) AS publications
          FROM is_author a JOIN is_in i ON i.doi = a.doi JOIN categories c ON c.code = i.code
          GROUP BY a.name, a.last_name, i.code, c.name)
) t ON t.name = m.name AND t.last_name = m.last_name
WHERE t.rank <= 5
