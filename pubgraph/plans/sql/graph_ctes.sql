-- Reference definitions, in DuckDB SQL, of the category table, the processed records and
-- the six graph tables, over the views paper_records, taxonomy_pages and author_lookups.
-- Each query file appends its own SELECT to this WITH list; a file that starts with a
-- comma first adds definitions of its own.
WITH
h4_chunks AS (
    SELECT p.page_id, p.fetched_at, u.i, u.chunk
    FROM taxonomy_pages p,
         unnest(string_split(p.html, '<h4')) WITH ORDINALITY AS u(chunk, i)
    WHERE u.i > 1 AND (u.chunk LIKE '>%' OR u.chunk LIKE ' %' OR u.chunk LIKE chr(10) || '%')
),
h4_bodies AS (
    SELECT page_id, fetched_at, i,
           split_part(substr(chunk, strpos(chunk, '>') + 1), '</h4>', 1) AS body
    FROM h4_chunks
),
h4_spans AS (
    SELECT page_id, fetched_at, i, body,
           strpos(body, '<span') AS s0
    FROM h4_bodies
    WHERE strpos(body, '<span') > 0
),
h4_parts AS (
    SELECT page_id, fetched_at, i,
           left(body, s0 - 1) AS before_span,
           substr(body, s0) AS from_span
    FROM h4_spans
),
h4_split AS (
    SELECT page_id, fetched_at, i, before_span,
           substr(from_span, strpos(from_span, '>') + 1) AS span_on
    FROM h4_parts
),
h4_text AS (
    SELECT page_id, fetched_at, i,
           CASE WHEN strpos(span_on, '</span>') > 0
                THEN left(span_on, strpos(span_on, '</span>') - 1) ELSE span_on END AS span_raw,
           before_span || CASE WHEN strpos(span_on, '</span>') > 0
                THEN substr(span_on, strpos(span_on, '</span>') + 7) ELSE '' END AS code_raw
    FROM h4_split
),
h4_decoded AS (
    SELECT page_id, fetched_at, i,
           replace(replace(replace(replace(replace(regexp_replace(span_raw, '<[^>]*>', '', 'g'),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS span_text,
           replace(replace(replace(replace(replace(regexp_replace(code_raw, '<[^>]*>', '', 'g'),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS code_text
    FROM h4_text
),
headings AS (
    SELECT page_id, fetched_at,
           CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS position,
           regexp_replace(code_text,
               '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS code,
           CASE WHEN length(span_text) <= 2 THEN '' ELSE substr(span_text, 2, length(span_text) - 2) END AS name
    FROM h4_decoded
),
categories AS (
    SELECT code, name FROM (
        SELECT code, name, row_number() OVER (
            PARTITION BY code ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
        FROM headings) WHERE rn = 1
),
cleaned AS (
    SELECT seq, doi,
           replace(replace(trim(regexp_replace(title, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), '\', ''), '''', '') AS title,
           replace(replace(report_no, '\', ''), '''', '') AS report_number,
           CASE WHEN regexp_full_match(update_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(update_date, '%Y-%m-%d') AS DATE) END AS update_date,
           TRY_CAST(nullif(regexp_extract(comments, '([0-9]+)[ \t\n\x0B\f\r]*pages', 1), '') AS INTEGER) AS n_pages,
           TRY_CAST(nullif(regexp_extract(comments, '([0-9]+)[ \t\n\x0B\f\r]*figures', 1), '') AS INTEGER) AS n_figures,
           string_split(categories, ' ') AS categories,
           coalesce(list_transform(
               list_filter(authors_parsed, lambda a: a IS NOT NULL AND len(a) >= 2 AND a[1] IS NOT NULL AND a[2] IS NOT NULL),
               lambda a: {'name': replace(replace(a[2], '\', ''), '''', ''),
                     'last_name': replace(replace(a[1], '\', ''), '''', '')}),
               []) AS authors,
           list_filter(regexp_split_to_array(submitter,
               '[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
               lambda t: t <> '') AS submitter_tokens
    FROM paper_records
    WHERE length(doi) > 0
),
processed AS (
    SELECT seq, doi, title, report_number, update_date, n_pages, n_figures, categories, authors,
           {'name': list_filter(authors, lambda a: list_contains(submitter_tokens, a.last_name))[1].name,
            'last_name': list_filter(authors, lambda a: list_contains(submitter_tokens, a.last_name))[1].last_name} AS submitter
    FROM cleaned
),
known_tokens AS (
    SELECT DISTINCT t.seq, t.doi, t.code
    FROM (SELECT seq, doi, unnest(categories) AS code FROM processed) t
    JOIN categories c ON c.code = t.code
),
admitted_seqs AS (SELECT DISTINCT seq, doi FROM known_tokens),
first_seqs AS (SELECT doi, min(seq) AS first_seq FROM admitted_seqs GROUP BY doi),
admission AS (
    SELECT p.seq, p.doi, a.seq IS NOT NULL AS admitted,
           coalesce(p.seq >= f.first_seq, false) AS attachable
    FROM processed p
    LEFT JOIN admitted_seqs a ON a.seq = p.seq
    LEFT JOIN first_seqs f ON f.doi = p.doi
),
publications AS (
    SELECT p.doi, p.title, p.report_number, p.update_date, p.n_pages, p.n_figures,
           f.first_seq, p.seq
    FROM processed p
    JOIN (SELECT doi, max(seq) AS seq FROM admitted_seqs GROUP BY doi) l ON l.seq = p.seq
    JOIN first_seqs f ON f.doi = p.doi
),
is_in AS (SELECT DISTINCT doi, code FROM known_tokens),
author_positions AS (
    SELECT p.seq, CAST(u.pos AS INTEGER) AS position, p.doi, u.a.name AS name, u.a.last_name AS last_name
    FROM processed p, unnest(p.authors) WITH ORDINALITY AS u(a, pos)
),
attachable_authors AS (
    SELECT ap.seq, ap.position, ap.doi, ap.name, ap.last_name
    FROM author_positions ap JOIN first_seqs f ON f.doi = ap.doi
    WHERE ap.seq >= f.first_seq
),
is_author AS (SELECT DISTINCT name, last_name, doi FROM attachable_authors),
persons AS (SELECT DISTINCT name, last_name FROM is_author),
submitted AS (
    SELECT DISTINCT p.submitter.name AS name, p.submitter.last_name AS last_name, p.doi
    FROM processed p JOIN first_seqs f ON f.doi = p.doi
    WHERE p.seq >= f.first_seq AND p.submitter.name IS NOT NULL
      AND EXISTS (SELECT 1 FROM persons q
                  WHERE q.name = p.submitter.name AND q.last_name = p.submitter.last_name)
),
matched_lookups AS (
    SELECT l.lookup_id, l.name, l.last_name
    FROM author_lookups l JOIN persons q ON q.name = l.name AND q.last_name = l.last_name
),
coauthor_pairs_all AS (
    SELECT a.name AS name1, a.last_name AS last_name1, b.name AS name2, b.last_name AS last_name2,
           count(DISTINCT a.doi) AS shared
    FROM is_author a JOIN is_author b ON a.doi = b.doi
         AND (a.last_name < b.last_name OR (a.last_name = b.last_name AND a.name < b.name))
    GROUP BY a.name, a.last_name, b.name, b.last_name
)
