weeks AS (
  SELECT kode_kab AS district_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
    count(*) AS reports, CAST(sum(suspect_diisolasi) AS BIGINT) AS suspects
  FROM latest WHERE kode_kab IS NOT NULL AND suspect_diisolasi IS NOT NULL
  GROUP BY ALL
)
SELECT a.district_id, a.week_start, a.reports, a.suspects, a.suspects / a.reports AS rate,
  sum(b.suspects) / sum(b.reports) AS baseline_rate
FROM weeks a JOIN weeks b ON a.district_id = b.district_id AND b.week_start BETWEEN a.week_start - 21 AND a.week_start - 7
WHERE a.suspects > 0
GROUP BY a.district_id, a.week_start, a.reports, a.suspects
HAVING a.suspects * sum(b.reports) >= 2 * sum(b.suspects) * a.reports
