from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from casestar.llm import source_terms

DOCUMENTS = "doc_id LONG, text STRING, lang STRING, source STRING, block INT, n INT"


def plain(rows, top=200):
    """Both parts by loops over all terms, in whole numbers."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        f = lambda p, q: (p - q) * (p - q) // q
        p = {s: share(counts[lang, s]) for s in sources}
        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(-f(p[s][t], whole[t]), t) for t in kept if counts[lang, s][t] > 0 and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def check(spark, rows, top=200):
    table = spark.createDataFrame([(k, *row, 1, 1) for k, row in enumerate(rows)], DOCUMENTS)
    got = source_terms.source_divergence(table).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, top)


def test_equals_loops_over_all_terms(spark):
    rng = random.Random(3)
    # Made up for the test: skewed words in several scripts, with separators, digits and capitals between them.
    words = ["The", "öl", "ÖL", "猫", "x\x85y", "don't", "a1b", "İ"] + [chr(97 + k % 26) * (1 + k // 26) for k in range(300)]
    rows = []
    for k in range(250):
        size = rng.choice([0, 1, 5, 60, 200])
        text = rng.choice([" ", "\n", "1", "_", "\x00"]).join(words[int(rng.paretovariate(0.6)) % len(words)] for _ in range(size))
        rows.append((text, rng.choice(["en", "en", "de", None]), rng.choice(["hot", "hot", "s1", "s2", None, ""])))
    rows += [(None, "en", "silent"), ("only here", "fr", "a"), ("", "fr", "b"), ("word " * 50_000, "en", "hot")]
    check(spark, rows)


def test_blocks_flushes_and_pieces_change_nothing(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(" ".join("t" + chr(97 + rng.randint(0, 25)) * rng.randint(1, 9) for _ in range(80)), "en", f"s{k % 5}") for k in range(120)]
    monkeypatch.setattr(source_terms, "BLOCK_CELLS", 100)
    check(spark, rows)
    pieces = source_terms.document_terms(b"Aa b1c aa " * 50)
    monkeypatch.setattr(source_terms, "PIECE", 7)
    assert source_terms.document_terms(b"Aa b1c aa " * 50) == pieces == Counter({b"aa": 100, b"b": 50, b"c": 50})


def test_shares_are_exact_for_huge_counts():
    total = np.array([7 * 10**15, 3])
    counts = np.array([5 * 10**15 + 12345, 1])
    assert source_terms.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, total)]


def test_empty_table(spark):
    check(spark, [])
