SELECT * EXCLUDE (file_name) FROM (${stream_csv_ingest})
