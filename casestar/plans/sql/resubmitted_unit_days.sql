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
)
SELECT unit_id, report_date, CAST(count(*) AS BIGINT) AS reports,
       min(received_at) AS first_received, max(received_at) AS last_received,
       arg_max(report_id, (received_at, report_id)) AS latest_report_id
FROM dated WHERE report_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
