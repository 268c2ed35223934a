SELECT DISTINCT ON (line_id) line_id, file_id, line_no, text, ingest_ts FROM doc_lines
WHERE file_id NOT IN (SELECT file_id FROM doc_files)
