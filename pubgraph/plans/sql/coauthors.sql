SELECT m.lookup_id, q.last_name AS CoAuthor, count(*) AS NumberOfPublications
FROM matched_lookups m
JOIN is_author p ON p.name = m.name AND p.last_name = m.last_name
JOIN is_author q ON q.doi = p.doi AND NOT (q.name = p.name AND q.last_name = p.last_name)
GROUP BY m.lookup_id, q.last_name
