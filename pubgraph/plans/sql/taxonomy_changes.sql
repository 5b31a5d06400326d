SELECT h.code,
       arg_min(h.page_id, (epoch_us(h.fetched_at), h.page_id)) AS first_page_id,
       arg_max(h.page_id, (epoch_us(h.fetched_at), h.page_id)) AS last_page_id,
       count(DISTINCT h.page_id) AS pages,
       count(DISTINCT h.name) AS names,
       c.name AS latest_name
FROM headings h JOIN categories c ON c.code = h.code
GROUP BY h.code, c.name
