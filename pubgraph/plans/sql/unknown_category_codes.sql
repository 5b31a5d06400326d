SELECT token, count(DISTINCT seq) AS records
FROM (SELECT seq, unnest(categories) AS token FROM processed WHERE categories IS NOT NULL)
WHERE token <> '' AND token NOT IN (SELECT code FROM categories)
GROUP BY token
