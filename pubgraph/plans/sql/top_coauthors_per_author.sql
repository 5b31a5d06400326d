, both_sides AS (
    SELECT name1 AS name, last_name1 AS last_name, name2 AS co_name, last_name2 AS co_last_name, shared FROM coauthor_pairs_all
    UNION ALL
    SELECT name2, last_name2, name1, last_name1, shared FROM coauthor_pairs_all
)
SELECT name, last_name, CAST(rank AS INTEGER) AS rank, co_name, co_last_name, shared FROM (
    SELECT *, row_number() OVER (PARTITION BY name, last_name
                                 ORDER BY shared DESC, co_last_name, co_name) AS rank
    FROM both_sides)
WHERE rank <= 3
