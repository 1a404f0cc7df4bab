SELECT report_id, unit_id, tanggal, kode_prov, kode_kab, status,
       CAST(CASE status
         WHEN 'closecontact_dikarantina' THEN 1 WHEN 'closecontact_discarded' THEN 2
         WHEN 'closecontact_meninggal' THEN 3 WHEN 'confirmation_meninggal' THEN 4
         WHEN 'confirmation_sembuh' THEN 5 WHEN 'probable_diisolasi' THEN 6
         WHEN 'probable_discarded' THEN 7 WHEN 'probable_meninggal' THEN 8
         WHEN 'suspect_diisolasi' THEN 9 WHEN 'suspect_discarded' THEN 10
         WHEN 'suspect_meninggal' THEN 11 END AS BIGINT) AS case_id,
       total
FROM (SELECT report_id, unit_id, tanggal, kode_prov, kode_kab,
             suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
             probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
             suspect_meninggal, closecontact_meninggal, probable_meninggal FROM case_reports)
UNPIVOT INCLUDE NULLS (total FOR status IN (
  suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
  probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
  suspect_meninggal, closecontact_meninggal, probable_meninggal))
