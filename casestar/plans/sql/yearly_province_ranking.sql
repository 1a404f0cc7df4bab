WITH t AS (
  SELECT substr(tanggal, 1, 4) AS year, status, kode_prov AS province_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS total
  FROM case_reports UNPIVOT INCLUDE NULLS (n FOR status IN (suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
    probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
    suspect_meninggal, closecontact_meninggal, probable_meninggal))
  WHERE kode_prov IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year, status ORDER BY total DESC) AS INT) AS rank FROM t
