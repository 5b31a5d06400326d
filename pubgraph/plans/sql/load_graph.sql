SELECT doi, title, report_number, update_date, n_pages, n_figures, first_seq, seq FROM publications
