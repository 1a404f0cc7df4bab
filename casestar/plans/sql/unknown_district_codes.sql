SELECT kode_kab AS district_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT report_id) AS BIGINT) AS reports,
       list_sort(list(DISTINCT kode_prov) FILTER (WHERE kode_prov IS NOT NULL)) AS provinces,
       list_sort(list(DISTINCT nama_kab) FILTER (WHERE nama_kab IS NOT NULL)) AS names
FROM case_reports
WHERE kode_kab IS NOT NULL AND kode_kab NOT IN (SELECT kode_kab FROM region_codes)
GROUP BY 1
