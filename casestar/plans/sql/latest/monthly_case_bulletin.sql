provinces AS (SELECT kode_prov AS province_id, min(nama_prov) AS province_name FROM region_codes GROUP BY ALL),
placed AS (
  SELECT strftime(l.report_date, '%Y-%m') AS month, p.province_id, p.province_name, r.kode_kab AS district_id,
    r.nama_kab AS district_name, confirmation_sembuh AS recovered, confirmation_meninggal AS died
  FROM latest l LEFT JOIN region_codes r ON r.kode_kab = l.kode_kab
  LEFT JOIN provinces p ON p.province_id = coalesce(r.kode_prov, l.kode_prov)
),
levels AS (
  SELECT month, 'nation' AS level, NULL AS province_id, NULL AS province_name, NULL AS district_id, NULL AS district_name,
    recovered, died FROM placed
  UNION ALL
  SELECT month, 'province', province_id, province_name, NULL, NULL, recovered, died FROM placed WHERE province_id IS NOT NULL
  UNION ALL
  SELECT month, 'district', province_id, province_name, district_id, district_name, recovered, died
  FROM placed WHERE district_id IS NOT NULL
)
SELECT month, level, province_id, province_name, district_id, district_name,
  CAST(coalesce(sum(recovered), 0) AS BIGINT) AS n_recovered, CAST(coalesce(sum(died), 0) AS BIGINT) AS n_died,
  CASE WHEN n_recovered + n_died > 0 THEN n_died / (n_recovered + n_died) END AS case_fatality
FROM levels GROUP BY month, level, province_id, province_name, district_id, district_name
