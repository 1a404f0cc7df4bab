"""District lineage against a brute-force walk over a small made-up master list."""

from __future__ import annotations

import pytest

from casestar.operators import lineage

MASTER = [
    # code, parent, formed_on
    ("A", None, None),
    ("B", "A", "2020-05-01"),
    ("C", "B", "2021-01-01"),
    ("D", "C", "2022-01-01"),
    ("E", None, None),
    ("F", "ZZ", "2020-07-01"),  # parent code not in the list
    ("G", "F", "2021-07-01"),
]


@pytest.fixture(scope="module")
def regions(spark):
    rows = [(c, f"name {c}", "10", "North", "kabupaten", p, f, None) for c, p, f in MASTER]
    return spark.createDataFrame(
        rows,
        "kode_kab STRING, nama_kab STRING, kode_prov STRING, nama_prov STRING, kind STRING, "
        "parent_kab STRING, formed_on STRING, prev_kode_prov STRING",
    )


def brute_force():
    parent = {c: p for c, p, _ in MASTER}
    out = {}
    for code in parent:
        path, cur = [code], code
        while parent.get(cur) is not None and parent[cur] in parent:
            cur = parent[cur]
            path.insert(0, cur)
        out[code] = (cur, len(path) - 1, path, parent.get(cur) is not None)
    return out


def test_root_lineage(regions):
    got = {r["district_id"]: (r["root_id"], r["depth"], r["path"], r["broken"]) for r in lineage.district_root_lineage(regions).collect()}
    assert got == brute_force()


def test_split_closure(regions):
    want = set()
    formed = {c: f for c, _, f in MASTER}
    for code, (_, depth, path, _) in brute_force().items():
        for i, anc in enumerate(path[:-1]):
            want.add((anc, code, depth - i, formed[code]))
    got = {tuple(r) for r in lineage.district_split_closure(regions).collect()}
    assert got == want
