"""Typed report dates: accepted shapes, impossible days, white space."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from casestar.functions.dates import date_pattern, parse_report_date

CASES = [
    ("2021-03-05", datetime.date(2021, 3, 5)),
    ("  2021-03-05 ", datetime.date(2021, 3, 5)),
    ("\t2021-03-05\n", datetime.date(2021, 3, 5)),
    ("05/03/2021", datetime.date(2021, 3, 5)),
    ("2021/03/05", datetime.date(2021, 3, 5)),
    ("2021-03-05T00:00:00", datetime.date(2021, 3, 5)),
    ("05/03/2021T00:00:00", datetime.date(2021, 3, 5)),
    ("2021-02-30", None),
    ("2020-02-29", datetime.date(2020, 2, 29)),
    ("2021-3-5", None),
    ("2021-03-05T10:00:00", None),
    ("T00:00:00", None),
    ("2021.03.05", None),
    ("0000-01-01", None),
    ("", None),
    (None, None),
]


def test_parse_report_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t STRING")
    got = [r[0] for r in df.select(parse_report_date(F.col("t"))).collect()]
    assert got == [d for _, d in CASES]


def test_iso_round_trip(spark):
    df = spark.createDataFrame([("2021-12-31",), (" 2020-01-01",)], "t STRING")
    out = df.select(F.trim("t").alias("t"), F.date_format(parse_report_date(F.col("t")), "yyyy-MM-dd").alias("p"))
    assert all(r["t"] == r["p"] for r in out.collect())


def test_date_pattern(spark):
    df = spark.createDataFrame([(" 2021-03-05T00:00:00",)], "t STRING")
    assert df.select(date_pattern("t")).first()[0] == " 9999-99-99T99:99:99"
