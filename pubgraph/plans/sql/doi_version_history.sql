SELECT p.doi, count(*) AS records,
       count(*) FILTER (WHERE a.admitted) AS admitted,
       f.first_seq, max(p.seq) AS last_seq,
       count(*) FILTER (WHERE NOT a.admitted AND p.seq < f.first_seq) AS rejected_before,
       count(*) FILTER (WHERE NOT a.admitted AND p.seq > f.first_seq) AS rejected_after,
       count(DISTINCT p.title) AS titles
FROM processed p JOIN admission a ON a.seq = p.seq
LEFT JOIN first_seqs f ON f.doi = p.doi
GROUP BY p.doi, f.first_seq
