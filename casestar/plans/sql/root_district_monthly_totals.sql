WITH RECURSIVE walk(district_id, root_id, next, depth, path) AS (
  SELECT kode_kab, kode_kab, parent_kab, 0, [kode_kab] FROM region_codes
  UNION ALL
  SELECT w.district_id, p.kode_kab, p.parent_kab, w.depth + 1, list_prepend(p.kode_kab, w.path)
  FROM walk w JOIN region_codes p ON p.kode_kab = w.next
),
lineage AS (
  SELECT district_id, root_id, CAST(depth AS INT) AS depth, path, next IS NOT NULL AS broken
  FROM walk w WHERE NOT EXISTS (SELECT 1 FROM region_codes p WHERE p.kode_kab = w.next)
),
reports AS (SELECT DISTINCT * FROM case_reports),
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
SELECT strftime(d.report_date, '%Y-%m') AS month, l.root_id, status, CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM (SELECT * FROM dated WHERE report_date IS NOT NULL AND kode_kab IS NOT NULL)
  UNPIVOT INCLUDE NULLS (n FOR status IN (suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
    probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
    suspect_meninggal, closecontact_meninggal, probable_meninggal)) d
JOIN lineage l ON l.district_id = d.kode_kab
GROUP BY 1, 2, 3
