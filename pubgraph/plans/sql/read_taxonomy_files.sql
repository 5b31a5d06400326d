, stored_files AS (
    SELECT file_id, saved_at, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
    FROM taxonomy_files
),
stored_elements AS (
    SELECT f.file_id, f.saved_at, CAST(u.pos AS INTEGER) AS position, u.e
    FROM stored_files f, unnest(CAST(json_extract(CASE WHEN f.is_array THEN f.body ELSE '[]' END, '$[*]') AS JSON[])) WITH ORDINALITY AS u(e, pos)
    WHERE f.is_array
),
valid_files AS (
    SELECT file_id FROM stored_files f
    WHERE is_array AND NOT EXISTS (
        SELECT 1 FROM stored_elements x WHERE x.file_id = f.file_id AND json_type(x.e) <> 'OBJECT')
),
file_rows AS (
    SELECT file_id, saved_at, position,
           json_extract_string(e, '$.code') AS code, json_extract_string(e, '$.name') AS name
    FROM stored_elements WHERE file_id IN (SELECT file_id FROM valid_files)
)
SELECT file_id, position, code, name FROM file_rows
