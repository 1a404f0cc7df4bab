named AS (
  SELECT kode_kab AS district_id, report_date, kode_prov AS province_id,
    lower(regexp_replace(regexp_replace(nama_kab, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS district_name, count(*) AS n
  FROM dated
  WHERE report_date IS NOT NULL AND kode_kab IS NOT NULL AND kode_prov IS NOT NULL AND nama_kab IS NOT NULL
  GROUP BY ALL
),
held AS (
  SELECT * FROM named
  QUALIFY row_number() OVER (PARTITION BY district_id, report_date ORDER BY n DESC, province_id, district_name) = 1
),
starts AS (
  SELECT * FROM held
  WINDOW w AS (PARTITION BY district_id ORDER BY report_date)
  QUALIFY lag(province_id) OVER w IS DISTINCT FROM province_id OR lag(district_name) OVER w IS DISTINCT FROM district_name
)
SELECT district_id, row_number() OVER w AS version, province_id, district_name,
  report_date AS valid_from, lead(report_date) OVER w - 1 AS valid_to
FROM starts WINDOW w AS (PARTITION BY district_id ORDER BY report_date)
