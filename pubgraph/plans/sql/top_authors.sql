SELECT name AS AuthorName, last_name AS AuthorLastName, count(*) AS NumberOfPublications
FROM is_author GROUP BY name, last_name
ORDER BY NumberOfPublications DESC, AuthorLastName, AuthorName LIMIT 5
