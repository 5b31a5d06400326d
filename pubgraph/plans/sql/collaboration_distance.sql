, both_ways AS (
    SELECT name1 AS a_name, last_name1 AS a_last, name2 AS b_name, last_name2 AS b_last FROM coauthor_pairs_all
    UNION ALL
    SELECT name2, last_name2, name1, last_name1 FROM coauthor_pairs_all
),
distances AS (
    SELECT * FROM (
        WITH RECURSIVE bfs(s_name, s_last, name, last_name, dist) USING KEY (s_name, s_last, name, last_name) AS (
            SELECT DISTINCT name, last_name, name, last_name, 0 FROM matched_lookups
            UNION
            SELECT b.s_name, b.s_last, p.b_name, p.b_last, min(b.dist) + 1
            FROM bfs b JOIN both_ways p ON p.a_name = b.name AND p.a_last = b.last_name
            WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r
                              WHERE r.s_name = b.s_name AND r.s_last = b.s_last
                                AND r.name = p.b_name AND r.last_name = p.b_last)
            GROUP BY b.s_name, b.s_last, p.b_name, p.b_last
        )
        SELECT * FROM bfs)
)
SELECT m.lookup_id, CAST(d.dist AS INTEGER) AS distance, count(*) AS persons
FROM matched_lookups m JOIN distances d ON d.s_name = m.name AND d.s_last = m.last_name
GROUP BY m.lookup_id, d.dist
