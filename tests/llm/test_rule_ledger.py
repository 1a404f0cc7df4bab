from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casestar.llm import rule_ledger

WORD = re.compile("[^\x20\x09-\x0d]+")


def measure(text):
    """The measurements of one text, by plain loops."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if count[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_capitals": sum("A" <= c <= "Z" for c in text),
        "n_letterless_words": sum(not re.search(r"[A-Za-z\x80-\U0010ffff]", word) for word in words),
    }


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: random words with symbols, every kind of white space and repeated passages.
    rng = random.Random(5)
    words = ["a", "b", "Öl", "straße", "C3", "12", "#", "&&", "x*y", " ", "猫", "don't", "-"]
    made = ["", None, " \t\n", "one", "a b c d e", "a a a a a a", "a b c d e a b c d e", "x\n\nx\r\nx\n x", "\n", "1 2 a 3", "\x00 \x1f", "\x85 y"]
    for _ in range(300):
        part = [rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", "\x0b", "\r\n", "\f"]) for _ in range(rng.randint(1, 60))]
        made.append("".join(part * rng.choice([1, 1, 2, 3])))
    made.append("long text " * 40_000 + "end")
    return made


def test_measurements_and_bits_equal_plain_loops(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    got = {r.doc_id: r for r in rule_ledger.write_ledger(rows).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        want = measure(text)
        assert got[k].measured.asDict() == want, repr(text)[:200]
        assert got[k].failures == sum(1 << place for place, fails in enumerate(rule_ledger.RULES.values()) if fails(want))


def test_policies_and_ablation_read_only_the_bits(spark):
    rng = random.Random(6)
    places = list(rule_ledger.RULES)
    bits = [rng.choice([0, 1, 2, 4, rng.randrange(1 << len(places))]) for _ in range(500)]
    ledger = spark.createDataFrame([(b,) for b in bits], "failures LONG")
    for policy, rules in rule_ledger.POLICIES.items():
        named = [{rule for rule in rules if b >> places.index(rule) & 1} for b in bits]
        assert rule_ledger.apply_policy(ledger, policy).count() == sum(not n for n in named)
        got = {r["rule"]: tuple(r)[1:] for r in rule_ledger.ablation(ledger, policy).collect()}
        assert got == {rule: (sum(rule in n for n in named), sum(n == {rule} for n in named), sum(map(bool, named))) for rule in rules}


def test_callers_columns_repeated_rows_and_empty_tables(spark):
    ddl = "doc_id LONG, text STRING, words INT, Lines INT, hashes STRING"
    rows = spark.createDataFrame([(1, "a b", 7, 8, "h"), (1, "a b", 7, 8, "h"), (None, None, None, None, None)], ddl)
    got = rule_ledger.write_ledger(rows)
    assert got.columns == [*rows.columns, "measured", "failures"]
    assert sorted((r.doc_id or 0, r.words or 0, r.Lines or 0, r.measured.n_words) for r in got.collect()) == [(0, 0, 0, 0), (1, 7, 8, 2), (1, 7, 8, 2)]
    assert rule_ledger.write_ledger(rows.limit(0)).collect() == []
    assert rule_ledger.ablation(got.limit(0), "web-2").collect() == []


def test_no_python_and_no_shuffle_of_texts(spark):
    plan = rule_ledger.write_ledger(spark.createDataFrame([(1, "a")], "doc_id LONG, text STRING").where(F.col("doc_id") > 0))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text and "Exchange" not in text
