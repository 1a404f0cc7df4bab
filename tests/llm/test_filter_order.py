from __future__ import annotations

import random
import re
from itertools import permutations

from casestar.llm.filter_order import audit_orders

DOCUMENTS = "doc_id LONG, text STRING, source STRING, failures INT, rows STRING"
LABELS = "doc_id LONG, quality INT, toxic INT"


def replay(documents, labels):
    """Apply the filters one after the other, for every part and order."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    first, fails = {}, {}
    for i, text, *_ in documents:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, *_ in documents:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails[i] = {
            name
            for name, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": first[text] < i,
            }.items()
            if failed
        }
    out = {}
    for part in {source or "" for _, _, source, *_ in documents}:
        ids = [i for i, _, source, *_ in documents if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                failing = [i for i in ids if name in fails[i]]
                redundant = sum(i not in left for i in failing)
                left -= gone
                total[name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), redundant, sum(fails[i] == {name} for i in ids), len(gone & good), len(gone & toxic),
                )
        for (p, order, step), counts in list(out.items()):
            if p == part:
                out[p, order, step] = (*counts, total[order[step - 1]])
    return out


def test_counts_equal_a_replay_of_every_order(spark):
    rng = random.Random(2)
    # Made up for the test: long and short texts with capitals, symbols, repeated words and copies across sources.
    bases = [" ".join(rng.choice(["w%d" % rng.randint(0, size), "Xy", "ö"]) for _ in range(length)) for size, length in [(3, 250), (900, 260), (900, 30), (5, 8)] * 4]
    texts = [*bases, *[b.upper() for b in bases[:6]], *[b + " # | $" for b in bases[2:9]], "", None, " \n "]
    documents = [(i, rng.choice(texts), rng.choice(["a", "b", "", None]), 5, "x") for i in range(-3, 160)]
    documents += [(1000 + k, "hot text", "a", 5, "x") for k in range(80)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(100)]
    got = audit_orders(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    want = replay(documents, labels)
    assert len(got) == len(want) == 3 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "t", "s", 0, ""), (1, "t", "s", 0, ""), (None, "t", "s", 0, "")], DOCUMENTS)
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, None), (None, 1, 1)], LABELS)
    first_step = audit_orders(rows, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first_step.kept, first_step.removed, first_step.good_lost, first_step.toxic_lost) == (1, 2, 2, 0)
    assert audit_orders(rows.limit(0), labels).collect() == []
    assert audit_orders(rows, labels.limit(0)).count() == 600
