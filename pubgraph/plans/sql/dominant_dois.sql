SELECT doi, count(*) AS records, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM processed) AS share
FROM processed GROUP BY doi
HAVING count(*) >= 0.01 * (SELECT count(*) FROM processed)
