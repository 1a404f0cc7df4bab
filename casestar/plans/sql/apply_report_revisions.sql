WITH revs AS (SELECT DISTINCT * FROM report_revisions),
norm AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS measure FROM revs),
winners AS (
  SELECT report_id,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'suspect_diisolasi') AS v_suspect_diisolasi,
  count(*) FILTER (WHERE measure = 'suspect_diisolasi') > 0 AS h_suspect_diisolasi,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'suspect_discarded') AS v_suspect_discarded,
  count(*) FILTER (WHERE measure = 'suspect_discarded') > 0 AS h_suspect_discarded,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'closecontact_dikarantina') AS v_closecontact_dikarantina,
  count(*) FILTER (WHERE measure = 'closecontact_dikarantina') > 0 AS h_closecontact_dikarantina,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'closecontact_discarded') AS v_closecontact_discarded,
  count(*) FILTER (WHERE measure = 'closecontact_discarded') > 0 AS h_closecontact_discarded,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'probable_diisolasi') AS v_probable_diisolasi,
  count(*) FILTER (WHERE measure = 'probable_diisolasi') > 0 AS h_probable_diisolasi,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'probable_discarded') AS v_probable_discarded,
  count(*) FILTER (WHERE measure = 'probable_discarded') > 0 AS h_probable_discarded,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'confirmation_sembuh') AS v_confirmation_sembuh,
  count(*) FILTER (WHERE measure = 'confirmation_sembuh') > 0 AS h_confirmation_sembuh,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'confirmation_meninggal') AS v_confirmation_meninggal,
  count(*) FILTER (WHERE measure = 'confirmation_meninggal') > 0 AS h_confirmation_meninggal,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'suspect_meninggal') AS v_suspect_meninggal,
  count(*) FILTER (WHERE measure = 'suspect_meninggal') > 0 AS h_suspect_meninggal,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'closecontact_meninggal') AS v_closecontact_meninggal,
  count(*) FILTER (WHERE measure = 'closecontact_meninggal') > 0 AS h_closecontact_meninggal,
  arg_max(new_total, (revised_at, revision_id)) FILTER (WHERE measure = 'probable_meninggal') AS v_probable_meninggal,
  count(*) FILTER (WHERE measure = 'probable_meninggal') > 0 AS h_probable_meninggal
  FROM norm GROUP BY report_id
),
lake AS (SELECT DISTINCT * FROM case_reports)
SELECT r.report_id, r.unit_id, r.tanggal, r.kode_prov, r.nama_prov, r.kode_kab, r.nama_kab,
  CASE WHEN w.h_suspect_diisolasi THEN w.v_suspect_diisolasi ELSE r.suspect_diisolasi END AS suspect_diisolasi,
  CASE WHEN w.h_suspect_discarded THEN w.v_suspect_discarded ELSE r.suspect_discarded END AS suspect_discarded,
  CASE WHEN w.h_closecontact_dikarantina THEN w.v_closecontact_dikarantina ELSE r.closecontact_dikarantina END AS closecontact_dikarantina,
  CASE WHEN w.h_closecontact_discarded THEN w.v_closecontact_discarded ELSE r.closecontact_discarded END AS closecontact_discarded,
  CASE WHEN w.h_probable_diisolasi THEN w.v_probable_diisolasi ELSE r.probable_diisolasi END AS probable_diisolasi,
  CASE WHEN w.h_probable_discarded THEN w.v_probable_discarded ELSE r.probable_discarded END AS probable_discarded,
  CASE WHEN w.h_confirmation_sembuh THEN w.v_confirmation_sembuh ELSE r.confirmation_sembuh END AS confirmation_sembuh,
  CASE WHEN w.h_confirmation_meninggal THEN w.v_confirmation_meninggal ELSE r.confirmation_meninggal END AS confirmation_meninggal,
  CASE WHEN w.h_suspect_meninggal THEN w.v_suspect_meninggal ELSE r.suspect_meninggal END AS suspect_meninggal,
  CASE WHEN w.h_closecontact_meninggal THEN w.v_closecontact_meninggal ELSE r.closecontact_meninggal END AS closecontact_meninggal,
  CASE WHEN w.h_probable_meninggal THEN w.v_probable_meninggal ELSE r.probable_meninggal END AS probable_meninggal,
  r.received_at, r.catatan,
  CAST(coalesce(CASE WHEN w.h_suspect_diisolasi THEN 1 ELSE 0 END + CASE WHEN w.h_suspect_discarded THEN 1 ELSE 0 END + CASE WHEN w.h_closecontact_dikarantina THEN 1 ELSE 0 END + CASE WHEN w.h_closecontact_discarded THEN 1 ELSE 0 END + CASE WHEN w.h_probable_diisolasi THEN 1 ELSE 0 END + CASE WHEN w.h_probable_discarded THEN 1 ELSE 0 END + CASE WHEN w.h_confirmation_sembuh THEN 1 ELSE 0 END + CASE WHEN w.h_confirmation_meninggal THEN 1 ELSE 0 END + CASE WHEN w.h_suspect_meninggal THEN 1 ELSE 0 END + CASE WHEN w.h_closecontact_meninggal THEN 1 ELSE 0 END + CASE WHEN w.h_probable_meninggal THEN 1 ELSE 0 END, 0) AS INT) AS revised
FROM lake r LEFT JOIN winners w ON w.report_id = r.report_id
