SELECT kode_kab AS district_id, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT count(*) FROM case_reports)::DOUBLE AS share
FROM case_reports GROUP BY 1
