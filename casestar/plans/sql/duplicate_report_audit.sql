SELECT report_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (unit_id, tanggal, kode_prov, nama_prov, kode_kab, nama_kab, suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
    probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
    suspect_meninggal, closecontact_meninggal, probable_meninggal, received_at, catatan)) = 1 AS identical,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM case_reports GROUP BY report_id HAVING count(*) >= 2
