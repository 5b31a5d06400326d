SELECT name, last_name, count(DISTINCT doi) AS submissions
FROM submitted GROUP BY name, last_name
ORDER BY submissions DESC, last_name, name LIMIT 10
