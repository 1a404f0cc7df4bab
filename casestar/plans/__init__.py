"""Runnable jobs: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the Parquet tables (case_reports, region_codes, feed_files,
report_revisions).  The functions only wire sources to operators; the logic
lives in ``casestar.operators``.
"""
