SELECT r.seq,
       CASE WHEN NOT coalesce(length(r.doi) > 0, false) THEN 'no_doi'
            WHEN r.categories IS NULL THEN 'null_categories'
            ELSE 'unknown_categories' END AS reason,
       coalesce(a.attachable, false) AS attachable
FROM paper_records r LEFT JOIN admission a ON a.seq = r.seq
WHERE NOT coalesce(a.admitted, false)
