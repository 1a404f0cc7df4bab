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
latest AS (
  SELECT *, row_number() OVER (PARTITION BY unit_id, report_date ORDER BY received_at DESC, report_id DESC) AS _rn
  FROM dated WHERE report_date IS NOT NULL
)
SELECT report_date, kode_kab AS district_id, CAST(CASE status
         WHEN 'closecontact_dikarantina' THEN 1 WHEN 'closecontact_discarded' THEN 2
         WHEN 'closecontact_meninggal' THEN 3 WHEN 'confirmation_meninggal' THEN 4
         WHEN 'confirmation_sembuh' THEN 5 WHEN 'probable_diisolasi' THEN 6
         WHEN 'probable_discarded' THEN 7 WHEN 'probable_meninggal' THEN 8
         WHEN 'suspect_diisolasi' THEN 9 WHEN 'suspect_discarded' THEN 10
         WHEN 'suspect_meninggal' THEN 11 END AS BIGINT) AS case_id, status,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM (SELECT * FROM latest WHERE _rn = 1 AND kode_kab IS NOT NULL)
UNPIVOT INCLUDE NULLS (n FOR status IN (suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
    probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
    suspect_meninggal, closecontact_meninggal, probable_meninggal))
GROUP BY report_date, kode_kab, status
