SELECT substr(tanggal, 1, 7) AS month, kode_prov AS province_id,
       split_part(status, '_', 1) AS status_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM case_reports UNPIVOT INCLUDE NULLS (n FOR status IN (
  suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
  probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
  suspect_meninggal, closecontact_meninggal, probable_meninggal))
WHERE kode_prov IS NOT NULL
GROUP BY ALL
