SELECT file_path, line_no, reason, column_name, line FROM logs_parsed WHERE load_status = 'quarantined'
