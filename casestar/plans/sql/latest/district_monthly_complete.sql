judged AS (
  SELECT *, kode_kab IN (SELECT kode_kab FROM region_codes) AND kode_kab IS NOT NULL AS listed FROM latest
),
own AS (SELECT unit_id, report_date AS day, kode_prov AS p, kode_kab AS d FROM judged WHERE listed AND kode_prov IS NOT NULL),
assigned AS (
  SELECT j.unit_id, j.report_date, own.p, own.d FROM judged j JOIN own USING (unit_id)
  WHERE NOT (listed AND kode_prov IS NOT NULL) AND (kode_prov IS NULL OR own.p = kode_prov) AND (NOT listed OR own.d = kode_kab)
  QUALIFY row_number() OVER (PARTITION BY j.unit_id, j.report_date ORDER BY abs(day - report_date), day) = 1
),
placed AS (
  SELECT strftime(report_date, '%Y-%m') AS month, listed AND kode_prov IS NOT NULL AS is_own,
    CASE WHEN is_own THEN kode_prov ELSE coalesce(p, kode_prov) END AS province_id,
    CASE WHEN is_own THEN kode_kab ELSE d END AS district_id, judged.* EXCLUDE (report_date)
  FROM judged LEFT JOIN assigned USING (unit_id, report_date)
),
long AS (
  FROM placed UNPIVOT INCLUDE NULLS (n FOR status IN (
    suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded, probable_diisolasi,
    probable_discarded, confirmation_sembuh, confirmation_meninggal, suspect_meninggal, closecontact_meninggal,
    probable_meninggal))
),
sums AS (
  SELECT month, province_id, district_id, status, count(*) AS reports,
    coalesce(sum(n) FILTER (is_own), 0) AS own, coalesce(sum(n) FILTER (NOT is_own), 0) AS other
  FROM long GROUP BY ALL
),
spread AS (
  SELECT *, sum(reports) FILTER (district_id IS NOT NULL) OVER w AS all_reports,
    coalesce(sum(other) FILTER (district_id IS NULL) OVER w, 0) AS without
  FROM sums WINDOW w AS (PARTITION BY month, province_id, status)
)
SELECT month, province_id, district_id, status, CAST(own AS BIGINT) AS own,
  CAST(CASE WHEN district_id IS NULL THEN 0 ELSE other END AS BIGINT) AS assigned,
  CASE WHEN district_id IS NULL THEN CAST(other AS DOUBLE) ELSE without * reports / all_reports END AS shared,
  own + assigned + shared AS total
FROM spread WHERE district_id IS NOT NULL OR all_reports IS NULL
