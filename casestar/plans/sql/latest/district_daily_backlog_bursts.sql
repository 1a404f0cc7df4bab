volumes AS (
  SELECT unit_id, report_date, report_id, kode_kab AS district_id,
    list_sum([coalesce(x, 0) FOR x IN [suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded,
      probable_diisolasi, probable_discarded, confirmation_sembuh, confirmation_meninggal, suspect_meninggal,
      closecontact_meninggal, probable_meninggal]]) AS volume
  FROM latest
),
kept AS (
  SELECT *, greatest(median(volume) OVER (PARTITION BY unit_id), 1.0) AS usual FROM volumes
),
counted AS (
  SELECT a.*,
    (SELECT count(*) FROM kept b WHERE b.district_id = a.district_id AND b.report_id <> a.report_id
      AND abs(b.report_date - a.report_date) <= 3) AS neighbours,
    (SELECT count(*) FROM kept b WHERE b.district_id = a.district_id AND b.report_id <> a.report_id
      AND abs(b.report_date - a.report_date) <= 3 AND b.volume >= 2 * b.usual) AS raised
  FROM kept a WHERE volume >= 10 * usual
)
SELECT unit_id, report_date, report_id, district_id, CAST(volume AS BIGINT), usual, neighbours, raised,
  CASE WHEN neighbours = 0 THEN 'unclear' WHEN 2 * raised >= neighbours THEN 'outbreak' ELSE 'backlog' END AS kind
FROM counted
