-- Fact rows with gap-free ids for one grain; {period} and {geo} are filled in.
WITH unpivoted AS (
  SELECT * FROM case_reports UNPIVOT INCLUDE NULLS (n FOR status IN (
    suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
    probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal,
    suspect_meninggal, closecontact_meninggal, probable_meninggal))
), statuses AS (
  SELECT status, row_number() OVER (ORDER BY status) AS case_id
  FROM (SELECT DISTINCT status FROM unpivoted)
), totals AS (
  SELECT {period} AS period, {geo} AS geo, status, CAST(coalesce(sum(n), 0) AS BIGINT) AS total
  FROM unpivoted
  WHERE tanggal IS NOT NULL AND {geo} IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY period, geo, status) AS BIGINT) AS id,
       geo AS {geo_out}, CAST(case_id AS BIGINT) AS case_id, period AS {period_out}, total
FROM totals JOIN statuses USING (status)
