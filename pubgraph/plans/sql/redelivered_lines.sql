SELECT seq, first_seq FROM (
    SELECT seq, min(seq) OVER (PARTITION BY staged_file, id, submitter, authors, title, comments,
                                   journal_ref, doi, report_no, categories, license, abstract,
                                   versions, update_date, authors_parsed) AS first_seq
    FROM paper_records)
WHERE seq > first_seq
