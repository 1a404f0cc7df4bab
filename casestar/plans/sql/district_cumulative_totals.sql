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
daily AS (
  SELECT kode_kab AS district_id, report_date, status, CAST(coalesce(sum(n), 0) AS BIGINT) AS daily_total
  FROM (SELECT * FROM dated WHERE report_date IS NOT NULL AND kode_kab IS NOT NULL)
  UNPIVOT INCLUDE NULLS (n FOR status IN (suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
    probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
    suspect_meninggal, closecontact_meninggal, probable_meninggal))
  GROUP BY ALL
)
SELECT *, CAST(sum(daily_total) OVER (PARTITION BY district_id, status ORDER BY report_date) AS BIGINT) AS cumulative_total
FROM daily
