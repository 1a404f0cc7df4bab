SELECT DISTINCT * FROM case_reports
