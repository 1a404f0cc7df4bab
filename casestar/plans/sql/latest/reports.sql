WITH trimmed AS (
  SELECT *, regexp_replace(regexp_replace(tanggal, '^\s+|\s+$', '', 'g'), 'T00:00:00$', '') AS _core
  FROM (SELECT DISTINCT * FROM case_reports)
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
latest AS (
  SELECT * FROM dated WHERE report_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
),
