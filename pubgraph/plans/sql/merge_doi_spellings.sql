, spelled AS (
    SELECT *, translate(regexp_replace(doi, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical
    FROM publications
),
people AS (
    SELECT canonical, count(DISTINCT {'name': a.name, 'last_name': a.last_name}) AS n
    FROM spelled s JOIN is_author a ON a.doi = s.doi GROUP BY canonical
),
codes AS (SELECT canonical, count(DISTINCT c.code) AS n FROM spelled s JOIN is_in c ON c.doi = s.doi GROUP BY canonical)
SELECT s.canonical AS doi, list_sort(list(s.doi)) AS spellings, arg_max_null(s.title, s.seq) AS title,
       arg_max_null(s.update_date, s.seq) AS update_date,
       coalesce(any_value(p.n), 0) AS authors, coalesce(any_value(c.n), 0) AS categories
FROM spelled s LEFT JOIN people p ON p.canonical = s.canonical LEFT JOIN codes c ON c.canonical = s.canonical
WHERE s.canonical <> '' GROUP BY s.canonical
