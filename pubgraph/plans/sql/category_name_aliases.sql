SELECT name, list_sort(list(code)) AS codes, CAST(count(*) AS INTEGER) AS n_codes
FROM categories WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 2
