WITH revs AS (SELECT DISTINCT * FROM report_revisions),
norm AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS measure FROM revs)
SELECT revision_id, report_id, status,
  CASE WHEN report_id NOT IN (SELECT report_id FROM case_reports) THEN 'unknown_report'
       ELSE 'unknown_status' END AS reason
FROM norm
WHERE report_id NOT IN (SELECT report_id FROM case_reports)
   OR measure NOT IN ('suspect_diisolasi', 'suspect_discarded', 'closecontact_dikarantina', 'closecontact_discarded',
    'probable_diisolasi', 'probable_discarded', 'confirmation_sembuh', 'confirmation_meninggal',
    'suspect_meninggal', 'closecontact_meninggal', 'probable_meninggal')
