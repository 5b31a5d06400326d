, both_ways AS (
    SELECT name1 AS a_name, last_name1 AS a_last, name2 AS b_name, last_name2 AS b_last FROM coauthor_pairs_all
    UNION ALL
    SELECT name2, last_name2, name1, last_name1 FROM coauthor_pairs_all
),
labels AS (
    SELECT * FROM (
        WITH RECURSIVE comp(name, last_name, lab) USING KEY (name, last_name) AS (
            SELECT name, last_name, {'l': last_name, 'n': name} FROM persons
            UNION
            SELECT x.name, x.last_name, x.lab FROM (
                SELECT p.b_name AS name, p.b_last AS last_name, min(c.lab) AS lab
                FROM comp c JOIN both_ways p ON p.a_name = c.name AND p.a_last = c.last_name
                GROUP BY p.b_name, p.b_last) x
            JOIN recurring.comp r ON r.name = x.name AND r.last_name = x.last_name
            WHERE x.lab < r.lab
        )
        SELECT * FROM comp)
)
SELECT name, last_name, lab.n AS rep_name, lab.l AS rep_last_name,
       count(*) OVER (PARTITION BY lab) AS size
FROM labels
