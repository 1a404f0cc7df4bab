from __future__ import annotations

import random
import re

from casestar.llm import similar_documents as module
from casestar.llm.components import connected_components
from casestar.llm.similar_documents import band_plan, similar_documents


def gram_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    sets = {i: gram_set(t) for i, t in rows if i is not None}
    alike = {
        i: {j for j in sets if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
        for i in sets
    }
    out = []
    for i in sets:
        group, todo = {i}, [i]
        while todo:
            new = alike[todo.pop()] - group
            group |= new
            todo += new
        copy = min([j for j in sets if sets[j] == sets[i] and sets[i]] or [i])
        out.append((i, min(group), copy, len(alike[i])))
    return sorted(out)


def made_up_corpus():
    """Texts made up for the test: chains of edits, copies, short, empty and missing texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for base in range(12):
        words = [word() for _ in range(rng.choice([6, 60, 200]))]
        for _ in range(6):
            rows.append((len(rows), " ".join(words)))
            if rng.random() < 0.8:
                words = list(words)
                words[rng.randrange(len(words))] = word()
    rows += [(len(rows) + k, t) for k, t in enumerate(["one two", "One, two!", "one", None, "", "...", "one two three"])]
    return [*rows, (None, rows[0][1]), rows[0], rows[9]]


def test_matches_brute_force_in_one_block_and_in_many(spark, monkeypatch):
    rows = made_up_corpus()
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    for block, block_grams in ((512, 10**6), (2, 10**6), (512, 40)):
        monkeypatch.setattr(module, "BLOCK", block)
        monkeypatch.setattr(module, "BLOCK_GRAMS", block_grams)
        assert sorted(map(tuple, similar_documents(frame).collect())) == brute_force(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id LONG, text STRING")).collect() == []


def test_band_plan_reaches_the_recall():
    bands, rows = band_plan(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 128


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k + 1, k) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "src LONG, dst LONG")).collect()))
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_dropping_keeps_columns_of_any_name(spark):
    text = "one two three four five six"
    frame = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, "other", None)], "doc_id LONG, text STRING, gone STRING")
    assert sorted(map(tuple, module.drop_similar(frame).collect())) == [(1, text, "a"), (3, "other", None)]
