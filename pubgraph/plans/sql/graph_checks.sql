SELECT * FROM (VALUES ('dup_publication', CAST(0 AS BIGINT)), ('dup_person', 0), ('dup_category', 0),
    ('is_in_dangling', 0), ('is_author_dangling', 0), ('submitted_dangling', 0),
    ('submitted_not_author', 0), ('publication_without_category', 0)) AS t(check_name, violations)
