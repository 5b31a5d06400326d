SELECT page_id, position, code, name FROM headings
