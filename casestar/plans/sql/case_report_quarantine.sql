WITH r AS (SELECT DISTINCT * FROM case_reports),
checks AS (
  SELECT r.report_id, list_filter([
    CASE WHEN NOT coalesce(regexp_matches(r.tanggal, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(r.tanggal, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN coalesce(r.suspect_diisolasi < 0, false) OR coalesce(r.suspect_discarded < 0, false) OR coalesce(r.closecontact_dikarantina < 0, false) OR coalesce(r.closecontact_discarded < 0, false) OR coalesce(r.probable_diisolasi < 0, false) OR coalesce(r.probable_discarded < 0, false) OR coalesce(r.confirmation_sembuh < 0, false) OR coalesce(r.confirmation_meninggal < 0, false) OR coalesce(r.suspect_meninggal < 0, false) OR coalesce(r.closecontact_meninggal < 0, false) OR coalesce(r.probable_meninggal < 0, false) THEN 'negative_count' END,
    CASE WHEN coalesce(r.suspect_diisolasi, r.suspect_discarded, r.closecontact_dikarantina, r.closecontact_discarded, r.probable_diisolasi, r.probable_discarded, r.confirmation_sembuh, r.confirmation_meninggal, r.suspect_meninggal, r.closecontact_meninggal, r.probable_meninggal) IS NULL THEN 'no_counts' END,
    CASE WHEN r.kode_kab IS NULL THEN 'null_district' END,
    CASE WHEN r.kode_prov IS NULL THEN 'null_province' END,
    CASE WHEN g.kode_kab IS NOT NULL AND r.kode_prov IS NOT NULL
          AND r.kode_prov IS DISTINCT FROM g.kode_prov AND r.kode_prov IS DISTINCT FROM g.prev_kode_prov THEN 'province_mismatch' END,
    CASE WHEN r.kode_kab IS NOT NULL AND g.kode_kab IS NULL THEN 'unknown_district' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM r LEFT JOIN region_codes g ON g.kode_kab = r.kode_kab
)
SELECT report_id, reasons FROM checks WHERE len(reasons) > 0
