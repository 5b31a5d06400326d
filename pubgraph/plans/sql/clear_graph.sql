SELECT * FROM (VALUES ('categories', CAST(0 AS BIGINT)), ('publications', 0), ('persons', 0),
    ('is_in', 0), ('is_author', 0), ('submitted', 0)) AS t(table_name, row_count)
