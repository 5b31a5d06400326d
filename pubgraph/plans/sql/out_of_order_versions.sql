SELECT seq, doi, update_date, newest_earlier FROM (
    SELECT p.seq, p.doi, p.update_date,
           max(p.update_date) OVER (PARTITION BY p.doi ORDER BY p.seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier
    FROM processed p JOIN admitted_seqs s ON s.seq = p.seq)
WHERE update_date IS NOT NULL AND update_date < newest_earlier
