SELECT DISTINCT * FROM logs_staging
