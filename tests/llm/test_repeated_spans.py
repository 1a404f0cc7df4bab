from __future__ import annotations

import random
import re

from casestar.llm.repeated_spans import WINDOW, remove_repeated_spans

SCHEMA = "doc_id LONG, text STRING, spans STRING"


def brute_force(rows):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - WINDOW + 1) if i is not None else ():
            w = tuple(words[k : k + WINDOW])
            first[w] = min(first.get(w, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - WINDOW + 1) if i is not None else ():
            if first[tuple(words[k : k + WINDOW])] < i:
                gone.update(range(k, k + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


def run(spark, rows, parts=3):
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(parts)
    return sorted(map(tuple, remove_repeated_spans(frame).drop("factors").collect()), key=repr)


def made_up_corpus(seed):
    """Texts made up for the test: shared passages, copies, edits, repeated words, odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 2)
    passages = [[word() for _ in range(rng.randint(8, 40))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages)[rng.randint(0, 5) :] if rng.random() < 0.6 else [word() for _ in range(20)]
        rows.append((i, "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words)))
    rows += [(60, rows[3][1]), (61, rows[5][1].replace("a", "ä", 1)), (62, None), (63, ""), (64, "zz " * 40), (65, "zz " * 30)]
    rows += [(None, rows[3][1]), (7, rows[7][1]), (7, rows[9][1]), (66, " ".join(word() for _ in range(3000)))]
    return rows


def test_matches_brute_force(spark):
    for seed in range(3):
        rows = made_up_corpus(seed)
        assert run(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_factors_are_copies_and_cover_what_is_removed(spark):
    rows = [(i, t) for i, t in dict(made_up_corpus(4)).items() if i is not None]
    texts = {i: (t or "").split() for i, t in rows}
    for found in remove_repeated_spans(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect():
        covered = set()
        for start, words, source, source_start in found.factors:
            assert source < found.doc_id and words >= WINDOW
            assert texts[found.doc_id][start : start + words] == texts[source][source_start : source_start + words]
            covered.update(range(start, start + words))
        assert len(covered) == found.n_removed


def test_a_copied_text_is_one_factor(spark):
    text = " ".join(f"w{k}" for k in range(500))
    frame = spark.createDataFrame([(1, text, "x"), (2, "before " + text, "x"), (3, text + " behind", "x")], SCHEMA).repartition(3)
    found = {r.doc_id: [tuple(f) for f in r.factors] for r in remove_repeated_spans(frame).collect()}
    assert found == {1: [], 2: [(1, 500, 1, 0)], 3: [(0, 500, 1, 0)]}
