SELECT last_name, count(*) AS edges_estimate
FROM is_author GROUP BY last_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM is_author)
