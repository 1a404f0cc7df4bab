last AS (SELECT max(report_date) AS d FROM dated),
arrived AS (SELECT dated.* FROM dated, last WHERE report_date IS NOT NULL AND received_at < d + 1),
first_seen AS (
  SELECT report_date, min(received_at) AS seen FROM arrived, last
  WHERE report_date BETWEEN d - 364 AND d - 120 GROUP BY unit_id, report_date
),
ages AS (
  SELECT age, avg(CASE WHEN seen < report_date + CAST(age AS INT) THEN 1.0 ELSE 0.0 END) AS completeness
  FROM first_seen, range(1, 15) t(age) GROUP BY age
),
newest AS (
  SELECT * FROM arrived
  QUALIFY row_number() OVER (PARTITION BY unit_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
),
totals AS (
  SELECT kode_prov AS province_id, report_date, status, CAST(coalesce(sum(n), 0) AS BIGINT) AS reported
  FROM (SELECT newest.* FROM newest, last WHERE kode_prov IS NOT NULL AND report_date > d - 14)
  UNPIVOT INCLUDE NULLS (n FOR status IN (suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded, probable_diisolasi,
  probable_discarded, confirmation_sembuh, confirmation_meninggal, suspect_meninggal, closecontact_meninggal, probable_meninggal))
  GROUP BY ALL
)
SELECT province_id, report_date, status, reported, completeness,
  CASE WHEN completeness > 0 THEN reported / completeness END AS estimated
FROM totals CROSS JOIN last LEFT JOIN ages ON age = d + 1 - report_date
