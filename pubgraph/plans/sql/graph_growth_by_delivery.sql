, deliveries AS (
    SELECT staged_file, staged_at, max(seq) AS hi FROM paper_records GROUP BY staged_file, staged_at
),
prefix_firsts AS (
    SELECT d.staged_file, d.staged_at, a.doi, min(a.seq) AS first_seq
    FROM deliveries d JOIN admitted_seqs a ON a.seq <= d.hi
    GROUP BY d.staged_file, d.staged_at, a.doi
),
prefix_is_in AS (
    SELECT DISTINCT d.staged_file, d.staged_at, k.doi, k.code
    FROM deliveries d JOIN known_tokens k ON k.seq <= d.hi
),
prefix_is_author AS (
    SELECT DISTINCT f.staged_file, f.staged_at, ap.name, ap.last_name, ap.doi
    FROM prefix_firsts f
    JOIN deliveries d ON d.staged_file = f.staged_file AND d.staged_at = f.staged_at
    JOIN author_positions ap ON ap.doi = f.doi AND ap.seq >= f.first_seq AND ap.seq <= d.hi
),
prefix_submitted AS (
    SELECT DISTINCT f.staged_file, f.staged_at, p.submitter.name AS name, p.submitter.last_name AS last_name, p.doi
    FROM prefix_firsts f
    JOIN deliveries d ON d.staged_file = f.staged_file AND d.staged_at = f.staged_at
    JOIN processed p ON p.doi = f.doi AND p.seq >= f.first_seq AND p.seq <= d.hi
    WHERE p.submitter.name IS NOT NULL
      AND EXISTS (SELECT 1 FROM prefix_is_author q
                  WHERE q.staged_file = f.staged_file AND q.staged_at = f.staged_at
                    AND q.name = p.submitter.name AND q.last_name = p.submitter.last_name)
)
SELECT d.staged_file, d.staged_at,
       (SELECT count(*) FROM prefix_firsts x WHERE x.staged_file = d.staged_file AND x.staged_at = d.staged_at) AS publications,
       (SELECT count(*) FROM (SELECT DISTINCT name, last_name FROM prefix_is_author x
                              WHERE x.staged_file = d.staged_file AND x.staged_at = d.staged_at)) AS persons,
       (SELECT count(*) FROM prefix_is_in x WHERE x.staged_file = d.staged_file AND x.staged_at = d.staged_at) AS is_in,
       (SELECT count(*) FROM prefix_is_author x WHERE x.staged_file = d.staged_file AND x.staged_at = d.staged_at) AS is_author,
       (SELECT count(*) FROM prefix_submitted x WHERE x.staged_file = d.staged_file AND x.staged_at = d.staged_at) AS submitted
FROM deliveries d
