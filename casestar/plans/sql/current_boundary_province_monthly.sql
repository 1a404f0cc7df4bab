WITH r AS (SELECT DISTINCT * FROM case_reports)
SELECT substr(u.tanggal, 1, 7) AS month, g.kode_prov AS province_id, status, CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM (SELECT * FROM r WHERE kode_kab IS NOT NULL)
  UNPIVOT INCLUDE NULLS (n FOR status IN (suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
    probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
    suspect_meninggal, closecontact_meninggal, probable_meninggal)) u
JOIN region_codes g ON g.kode_kab = u.kode_kab
GROUP BY 1, 2, 3
