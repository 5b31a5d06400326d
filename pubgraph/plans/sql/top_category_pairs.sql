SELECT c1.name AS Category1, c2.name AS Category2, count(*) AS commonPublications
FROM is_in a JOIN is_in b ON a.doi = b.doi AND a.code <> b.code
JOIN categories c1 ON c1.code = a.code
JOIN categories c2 ON c2.code = b.code
WHERE c1.name <> c2.name
GROUP BY a.code, b.code, c1.name, c2.name
ORDER BY commonPublications DESC, Category1, Category2, a.code, b.code
LIMIT 5
