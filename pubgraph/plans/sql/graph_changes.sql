, deliveries AS (SELECT staged_file, staged_at, max(seq) AS hi FROM paper_records GROUP BY staged_file, staged_at),
-- The graph after each delivery, built from all records up to its end.
firsts AS (
    SELECT d.hi, k.doi, min(k.seq) AS first_seq, max(k.seq) AS seq, count(DISTINCT k.code) AS codes
    FROM deliveries d JOIN known_tokens k ON k.seq <= d.hi GROUP BY d.hi, k.doi
),
authors AS (
    SELECT f.hi, f.doi, count(DISTINCT {'name': a.name, 'last_name': a.last_name}) AS authors
    FROM firsts f JOIN author_positions a ON a.doi = f.doi AND a.seq BETWEEN f.first_seq AND f.hi GROUP BY f.hi, f.doi
),
submitters AS (
    SELECT f.hi, f.doi, count(DISTINCT p.submitter) AS submitters
    FROM firsts f JOIN processed p ON p.doi = f.doi AND p.seq BETWEEN f.first_seq AND f.hi
    WHERE p.submitter.name IS NOT NULL GROUP BY f.hi, f.doi
),
graphs AS (
    SELECT f.hi, f.doi, p.title, p.report_number, p.update_date, p.n_pages, p.n_figures, f.codes,
           coalesce(a.authors, 0) AS authors, coalesce(s.submitters, 0) AS submitters
    FROM firsts f JOIN processed p ON p.seq = f.seq
    LEFT JOIN authors a ON a.hi = f.hi AND a.doi = f.doi
    LEFT JOIN submitters s ON s.hi = f.hi AND s.doi = f.doi
),
compared AS (
    SELECT g.*, b.doi IS NULL AS created,
           CASE WHEN b.doi IS NULL THEN [] ELSE list_filter([
               CASE WHEN g.title IS DISTINCT FROM b.title THEN 'title' END,
               CASE WHEN g.report_number IS DISTINCT FROM b.report_number THEN 'report_number' END,
               CASE WHEN g.update_date IS DISTINCT FROM b.update_date THEN 'update_date' END,
               CASE WHEN g.n_pages IS DISTINCT FROM b.n_pages THEN 'n_pages' END,
               CASE WHEN g.n_figures IS DISTINCT FROM b.n_figures THEN 'n_figures' END], lambda x: x IS NOT NULL) END AS changed_fields,
           g.codes - coalesce(b.codes, 0) AS new_categories, g.authors - coalesce(b.authors, 0) AS new_authors,
           g.submitters - coalesce(b.submitters, 0) AS new_submitters
    FROM graphs g
    LEFT JOIN (SELECT hi, lag(hi) OVER (ORDER BY hi) AS earlier FROM deliveries) o ON o.hi = g.hi
    LEFT JOIN graphs b ON b.hi = o.earlier AND b.doi = g.doi
)
SELECT d.staged_file, d.staged_at, c.doi, c.created, c.changed_fields, c.new_categories, c.new_authors, c.new_submitters
FROM compared c JOIN deliveries d ON d.hi = c.hi
WHERE c.created OR len(c.changed_fields) > 0 OR c.new_categories + c.new_authors + c.new_submitters > 0
