WITH p AS (
  SELECT kode_kab AS district_id, kode_prov AS province_id, CAST(count(*) AS BIGINT) AS rows,
         min(tanggal) AS min_tanggal, max(tanggal) AS max_tanggal
  FROM case_reports WHERE kode_kab IS NOT NULL AND kode_prov IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM p WHERE district_id IN (SELECT district_id FROM p GROUP BY 1 HAVING count(*) >= 2)
