revised AS (
  SELECT report_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, revised_at, revision_id, new_total
  FROM (SELECT DISTINCT * FROM report_revisions)
  QUALIFY row_number() OVER (PARTITION BY report_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), revised_at ORDER BY revision_id DESC) = 1
),
stored AS (
  SELECT report_id, status, n FROM (SELECT DISTINCT * FROM case_reports)
  UNPIVOT INCLUDE NULLS (n FOR status IN (suspect_diisolasi, suspect_discarded, closecontact_dikarantina, closecontact_discarded, probable_diisolasi,
  probable_discarded, confirmation_sembuh, confirmation_meninggal, suspect_meninggal, closecontact_meninggal, probable_meninggal))
),
versions AS (
  SELECT s.report_id, s.status, r.new_total AS value, r.revision_id, r.revised_at AS valid_from
  FROM stored s JOIN revised r USING (report_id, status)
  UNION ALL
  SELECT report_id, status, n, NULL, NULL FROM stored SEMI JOIN revised USING (report_id, status)
)
SELECT report_id, status, row_number() OVER w - 1 AS version, value, revision_id, valid_from, lead(valid_from) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY report_id, status ORDER BY valid_from NULLS FIRST)
