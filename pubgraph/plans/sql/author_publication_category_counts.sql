SELECT m.lookup_id, pub.title AS Publication, count(*) AS NumberOfCategories
FROM matched_lookups m
JOIN is_author p ON p.name = m.name AND p.last_name = m.last_name
JOIN publications pub ON pub.doi = p.doi
JOIN is_in i ON i.doi = p.doi
GROUP BY m.lookup_id, pub.title
