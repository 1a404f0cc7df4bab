WITH reports AS (SELECT DISTINCT * FROM case_reports),
trimmed AS (
  SELECT *, regexp_replace(regexp_replace(tanggal, '^\s+|\s+$', '', 'g'), 'T00:00:00$', '') AS _core
  FROM reports
),
dated AS (
  SELECT * EXCLUDE (_core),
    CAST(CASE
      WHEN regexp_matches(_core, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(_core, '%Y-%m-%d')
      WHEN regexp_matches(_core, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(_core, '%d/%m/%Y')
      WHEN regexp_matches(_core, '^\d{4}/\d{2}/\d{2}$') THEN try_strptime(_core, '%Y/%m/%d')
    END AS DATE) AS report_date
  FROM trimmed
),
d AS (
  SELECT strftime(report_date, '%Y-%m') AS month,
         (epoch(received_at) - epoch(CAST(report_date + 1 AS TIMESTAMP))) / 3600.0 AS delay
  FROM dated WHERE report_date IS NOT NULL
)
SELECT month, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE delay <= 0) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE delay > 0 AND delay <= 168) AS BIGINT) AS late_1_7d,
       CAST(count(*) FILTER (WHERE delay > 168) AS BIGINT) AS late_over_7d,
       max(delay) AS max_delay_hours
FROM d GROUP BY month
