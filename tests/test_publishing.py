"""Totals as known at past month ends, change feeds and JSON deliveries, on rows made up for the tests."""

from __future__ import annotations

import calendar
import datetime
import random
from collections import defaultdict
from casestar.operators.vintages import monthly_totals_as_known
from casestar.spec import MEASURES
from casestar.streaming.jobs import REVISION_DDL
from tests.helpers import lake_rows

USED = MEASURES[:3]


def month_end(time):
    return datetime.date(time.year, time.month, calendar.monthrange(time.year, time.month)[1])


def replay(reports, revisions):
    """Every month end anew, from what was known by then."""
    ends = {month_end(r["received_at"]) for r in reports} | {month_end(r[4]) for r in revisions}
    out = {}
    for end in ends:
        latest = {}
        for r in reports:
            if month_end(r["received_at"]) <= end and r["tanggal"] != "?":
                key = r["unit_id"], r["tanggal"]
                latest[key] = max(latest.get(key, (datetime.datetime.min, 0, None)), (r["received_at"], r["report_id"], r), key=lambda v: v[:2])
        totals = defaultdict(int)
        for _, _, r in latest.values():
            if r["kode_prov"] is None:
                continue
            for m in MEASURES:
                known = [(v[4], v[0], v[3]) for v in revisions if v[1] == r["report_id"] and v[2].strip().lower() == m and month_end(v[4]) <= end]
                value = max(known, key=lambda v: v[:2])[2] if known else r.get(m, 0)
                totals[r["tanggal"][:7], r["kode_prov"], m] += value or 0
        out |= {(end, *key): total for key, total in totals.items()}
    return out


def test_totals_as_known_equal_a_replay(spark):
    rng = random.Random(4)
    moment = lambda: datetime.datetime(2021, 1, 1) + datetime.timedelta(hours=rng.randrange(24 * 400), minutes=rng.choice([0, 1]))
    reports = [
        {"report_id": k, "unit_id": rng.randint(1, 6), "tanggal": rng.choice(["2021-01-05", "2021-01-06", "2021-02-01", "?"]),
         "kode_prov": rng.choice(["11", "12", None]), "received_at": moment(), **{m: rng.choice([None, 1, 5, 9]) for m in USED}}
        for k in range(90)
    ]
    revisions = [
        (k, rng.randint(0, 95), rng.choice([f" {USED[0].upper()}", USED[1], USED[1], "other"]), rng.choice([None, 0, 100, 1000]), moment(), None)
        for k in range(150)
    ]
    cases = lake_rows(spark, reports + reports[:9])
    got = monthly_totals_as_known(cases, spark.createDataFrame(revisions + revisions[:5], REVISION_DDL)).collect()
    want = replay(reports, revisions)
    assert len(got) == len(want) and {tuple(r)[:4]: r.total for r in got} == want
