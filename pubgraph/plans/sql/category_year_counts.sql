SELECT i.code, CAST(year(p.update_date) AS INTEGER) AS year, count(*) AS publications
FROM is_in i JOIN publications p ON p.doi = i.doi
GROUP BY i.code, year(p.update_date)
