WITH p AS (
  SELECT kode_prov AS province_id, nama_prov AS province_name, CAST(count(*) AS BIGINT) AS rows
  FROM case_reports WHERE kode_prov IS NOT NULL AND nama_prov IS NOT NULL GROUP BY 1, 2
)
SELECT *, lower(regexp_replace(regexp_replace(province_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized
FROM p WHERE province_id IN (SELECT province_id FROM p GROUP BY 1 HAVING count(*) >= 2)
