from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from casestar.llm.personal_data import base_spans, find_personal_data, mask_personal_data, spans_text

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return (
        True,
        kind == 1 and all(int(p) <= 255 for p in text.split(".")),
        12 <= len(digits) <= 19 and luhn(digits),
        9 <= len(digits) <= 15,
    )[kind]


def test_fixed_formats_match_the_plain_patterns():
    """Random strings of the characters that matter, made up for the test."""
    rng = random.Random(0)
    pieces = ["a@b.c", "4111 1111-1111 1111", "1.2.3.4", "+1 (555) 123-4567", "@", ".", "-", "+", " ", "_", "x", "256", "é", "0007"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 9)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if valid(k, m[0]))
        assert base_spans(text) == want, text


def test_long_runs_take_no_long_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "256." * 100_000, "+1" * 100_000, "a@" * 100_000):
        assert base_spans(text) == []


def made_up_accounts():
    """Contacts and account numbers made up for the test."""
    rows = [(k, f"Some words, account no: user{k}@mail.example and more") for k in range(9)]
    rows += [(20, "é account no: QX-77-1203 end"), (21, "order: QX-77-9999 end"), (22, None), (23, ""), (24, "plain text")]
    return [*rows, (None, rows[0][1]), rows[9], (1, "other 10.0.0.1")]


def test_labels_of_seeds_find_other_identifiers(spark):
    frame = spark.createDataFrame([(*r, "s") for r in made_up_accounts()], "doc_id LONG, text STRING, spans STRING")
    found = find_personal_data(frame).select("doc_id", spans_text("spans"), spans_text("base")).collect()
    assert len(found) == frame.count()
    assert [tuple(r) for r in found if r.doc_id == 20] == [(20, "id:14:24", "")] * 2
    assert [r[1] for r in found if r.doc_id in (21, 22, 23, 24)] == [""] * 4
    assert sorted(r[1] for r in found if r.doc_id == 1) == ["email:24:42", "ip:6:14"]
    assert find_personal_data(frame.where(F.lit(False))).collect() == []


def test_masking_keeps_rows_and_columns(spark):
    frame = spark.createDataFrame([(*r, "s") for r in made_up_accounts()], "doc_id LONG, text STRING, source STRING")
    masked = mask_personal_data(frame)
    assert masked.columns == frame.columns and masked.count() == frame.count()
    texts = {(r.doc_id, r.text) for r in masked.collect()}
    assert {(20, "é account no: <id> end"), (22, None), (1, "other <ip>"), (None, "Some words, account no: <email> and more")} <= texts


def test_labels_sent_in_several_slices_find_the_same(spark):
    """Two kinds of labels, made up for the test, searched one slice of labels at a time."""
    rows = [(k, f"account no: user{k}@mail.example, reach = 10.0.0.{k}") for k in range(9)]
    frame = spark.createDataFrame([*rows, (20, "account no: QX-77-1203, reach = host-42x")], "doc_id LONG, text STRING")
    whole, sliced = (find_personal_data(frame, n).collect() for n in (10, 1))
    assert sorted(whole) == sorted(sliced) and [len(r.spans) for r in whole if r.doc_id == 20] == [2]
    assert sorted(mask_personal_data(frame, 10).collect()) == sorted(mask_personal_data(frame, 1).collect())


def test_long_identifiers_are_found_whole(spark):
    """A signed token made up for the test, behind a label that addresses support."""
    token = ".".join(["x7" * 150, "Qz-4" * 60, "k9" * 40])
    rows = [*made_up_accounts(), (30, f"account no: {token} end")]
    masked = mask_personal_data(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert [r.text for r in masked.collect() if r.doc_id == 30] == ["account no: <id> end"]


def test_found_identifiers_support_further_labels(spark):
    """Accounts made up for the test; no fixed format ever stands behind the second label."""
    rows = [(k, f"account no: user{k}@mail.example") for k in range(40)]
    rows += [(50 + k, f"account no: QX-77-{k}, then customer: QX-77-{k}") for k in range(8)]
    frame = spark.createDataFrame([*rows, (90, "customer: ZZ-81-5"), (91, "order: ZZ-81-6")], "doc_id LONG, text STRING")
    texts = {r.doc_id: r.text for r in mask_personal_data(frame).collect()}
    assert texts[90] == "customer: <id>" and texts[91] == "order: ZZ-81-6"


def test_labels_in_prose_and_keys(spark):
    """Prose, keys and member numbers made up for the test; the words before each label vary."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = [(k, f'{prose(90)} token = "{rng.getrandbits(160):040x}" {prose(90)}') for k in range(12)]
    rows += [(20 + k, f"{prose(90)} member user{k}@mail.example {prose(90)} the 10.0.0.{k} {'the boat ' * 900}") for k in range(12)]
    rows += [(50, f'{prose(3)} token = "short-77" end'), (51, f"{prose(3)} member QX-77-12 end"), (52, "so the 2024-25 season")]
    texts = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()}
    assert all('token = "<id>"' in texts[k] for k in [*range(12), 50])
    assert texts[51].endswith("member <id> end") and texts[52] == rows[-1][1]


def test_a_key_is_found_whole_though_a_part_looks_like_a_card(spark):
    """A key made up for the test, with a valid card number inside."""
    frame = spark.createDataFrame([(1, "see ab4111111111111111cdef0123456789abcdef now")], "doc_id LONG, text STRING")
    assert [r.text for r in mask_personal_data(frame).collect()] == ["see <id> now"]


def test_every_plain_word_counts_against_a_label(spark):
    """Prose made up for the test; addresses stand behind a common word a few times."""
    rows = [(k, f"the 10.0.0.{k} {'so it was ' * 150}") for k in range(12)]
    rows += [(20 + k, "the boat and the sea, then the end") for k in range(80)]
    rows += [(200, "so the 2024-25 season")]
    texts = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()}
    assert texts[200] == rows[-1][1] and texts[3].startswith("the <ip> ")


def test_labels_are_found_over_many_generations(spark):
    """Accounts made up for the test: each label shares its values with the one before only."""
    labels = ["account no", "customer", "member", "holder", "payee"]
    rows = [(k, f"account no: user{k}@mail.example") for k in range(1600)]
    for one, other, count in zip(labels, labels[1:], (400, 100, 25, 6)):
        rows += [(2000 + count + j, f"{one}: Q{count}-77-{j}, then {other}: Q{count}-77-{j}") for j in range(count)]
    frame = spark.createDataFrame([*rows, (9000, "payee: ZZ-81-5"), (9001, "order: ZZ-81-6")], "doc_id LONG, text STRING")
    texts = {r.doc_id: r.text for r in mask_personal_data(frame).collect()}
    assert texts[9000] == "payee: <id>" and texts[9001] == "order: ZZ-81-6"
