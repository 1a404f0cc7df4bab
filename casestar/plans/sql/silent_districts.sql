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
last_seen AS (
  SELECT kode_kab, max(report_date) AS last_report_date FROM dated
  WHERE report_date IS NOT NULL AND kode_kab IS NOT NULL GROUP BY 1
)
SELECT r.kode_kab AS district_id, r.nama_kab AS district_name, r.kode_prov AS province_id, l.last_report_date
FROM region_codes r LEFT JOIN last_seen l ON l.kode_kab = r.kode_kab
WHERE l.last_report_date IS NULL
   OR l.last_report_date < (SELECT max(report_date) FROM dated) - 13
