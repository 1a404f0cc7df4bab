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
bounds AS (SELECT date_trunc('month', min(report_date)) AS lo, date_trunc('month', max(report_date)) AS hi FROM dated),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds),
seen AS (
  SELECT kode_kab, CAST(date_trunc('month', report_date) AS DATE) AS m, count(DISTINCT report_date) AS days
  FROM dated WHERE report_date IS NOT NULL AND kode_kab IS NOT NULL GROUP BY 1, 2
)
SELECT r.kode_kab AS district_id, strftime(months.m, '%Y-%m') AS month,
       CAST(coalesce(seen.days, 0) AS BIGINT) AS days_reported,
       CAST(day(last_day(months.m)) AS INT) AS days_in_month,
       coalesce(seen.days, 0) / day(last_day(months.m))::DOUBLE AS completeness
FROM region_codes r CROSS JOIN months
LEFT JOIN seen ON seen.kode_kab = r.kode_kab AND seen.m = months.m
