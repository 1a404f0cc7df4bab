SELECT status,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS zeros,
       CAST(count(*) FILTER (WHERE n < 0) AS BIGINT) AS negatives,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total,
       CAST(max(n) AS BIGINT) AS max_value
FROM case_reports UNPIVOT INCLUDE NULLS (n FOR status IN (
  suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
  probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
  suspect_meninggal, closecontact_meninggal, probable_meninggal))
GROUP BY status
