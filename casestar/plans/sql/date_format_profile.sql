SELECT regexp_replace(tanggal, '[0-9]', '9', 'g') AS pattern,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT report_id) AS BIGINT) AS reports,
       min(tanggal) AS min_value, max(tanggal) AS max_value
FROM case_reports GROUP BY 1
