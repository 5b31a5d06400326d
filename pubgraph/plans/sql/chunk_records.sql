SELECT seq, CAST((rn - 1) // 50000 AS INTEGER) AS chunk_id
FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS rn FROM paper_records)
WHERE rn <= 3 * 50000
