SELECT i.code, count(*) AS publications, count(p.n_pages) AS with_pages,
       avg(p.n_pages) AS avg_pages, max(p.n_pages) AS max_pages, avg(p.n_figures) AS avg_figures
FROM is_in i JOIN publications p ON p.doi = i.doi
GROUP BY i.code
