daily AS (
  SELECT kode_prov AS province_id, report_date, status, CAST(coalesce(sum(n), 0) AS BIGINT) AS total
  FROM (SELECT * FROM latest WHERE kode_prov IS NOT NULL)
  UNPIVOT INCLUDE NULLS (n FOR status IN (suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded, probable_diisolasi,
  probable_discarded, confirmation_sembuh, confirmation_meninggal, suspect_meninggal, closecontact_meninggal, probable_meninggal))
  GROUP BY ALL
)
SELECT a.province_id, a.report_date, a.status, a.total, CAST(sum(b.total) AS BIGINT), sum(b.total) / 7.0
FROM daily a JOIN daily b ON a.province_id = b.province_id AND a.status = b.status
 AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
GROUP BY a.province_id, a.report_date, a.status, a.total
