SELECT * FROM strict_lines QUALIFY row_number() OVER (PARTITION BY txid ORDER BY record_ts DESC, line_id DESC) = 1
