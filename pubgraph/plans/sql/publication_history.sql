, deliveries AS (SELECT max(seq) AS hi FROM paper_records GROUP BY staged_file, staged_at),
-- The publications as they stand after each delivery, each found from all earlier records.
standing AS (
    SELECT d.hi, k.doi, max(k.seq) AS seq FROM deliveries d JOIN known_tokens k ON k.seq <= d.hi GROUP BY d.hi, k.doi
),
states AS (
    SELECT s.hi, s.doi, {'title': p.title, 'report_number': p.report_number, 'update_date': p.update_date,
                         'n_pages': p.n_pages, 'n_figures': p.n_figures} AS props
    FROM standing s JOIN processed p ON p.seq = s.seq
),
begun AS (
    SELECT * FROM (SELECT *, lag(props) OVER w AS before, row_number() OVER w AS n FROM states WINDOW w AS (PARTITION BY doi ORDER BY hi))
    WHERE n = 1 OR before IS DISTINCT FROM props
)
SELECT doi, props.title AS title, props.report_number AS report_number, props.update_date AS update_date,
       props.n_pages AS n_pages, props.n_figures AS n_figures, hi AS valid_from,
       lead(hi) OVER (PARTITION BY doi ORDER BY hi) AS valid_to
FROM begun
