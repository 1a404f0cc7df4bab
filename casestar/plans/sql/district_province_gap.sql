WITH t AS (
  SELECT tanggal, kode_prov AS province_id, status,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS province_total,
         CAST(coalesce(sum(n) FILTER (WHERE kode_kab IS NOT NULL), 0) AS BIGINT) AS district_sum
  FROM case_reports UNPIVOT INCLUDE NULLS (n FOR status IN (
    suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
    probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
    suspect_meninggal, closecontact_meninggal, probable_meninggal))
  WHERE kode_prov IS NOT NULL
  GROUP BY ALL
)
SELECT *, province_total - district_sum AS difference FROM t WHERE province_total <> district_sum
