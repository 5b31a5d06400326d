SELECT seq, title, report_number FROM processed
