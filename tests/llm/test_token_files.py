from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casestar.llm import token_files
from casestar.llm.packing import pack_documents, pack_lengths, pack_sequences
from casestar.llm.tokens import TextEncoder

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")]
# Odd texts made up for the test.
TEXTS = [
    "The cat's hat, don't STOP!!", None, "", "  ", "É ﬁ ǅ İ  x y é ́a", "12 3.5 a1b2", "<|endoftext|> <|ENDOFTEXT|> end",
    "tab\there\x0bthere\x0cend", "a\u0085b \x1c c", "ΑΣ ΣΑΣ.", "日本語 テスト", "Stop. stop., 5., é, ,. a.b. ...", "word " * 3000, "x" * 3000,
]


@pytest.mark.parametrize("path", FILES)
def test_ids_are_those_of_whole_texts(path):
    encoder, plain = TextEncoder(path), Tokenizer.from_file(path)
    for texts in (TEXTS, TEXTS[:6], TEXTS[::-1], []):
        ids, first = encoder.encode(pa.array(["Before É", *texts, "after"], pa.string()).slice(1, len(texts)))
        for k, text in enumerate(texts):
            assert ids[first[k] : first[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_words_built_to_share_a_hash_keep_their_ids():
    # Two words in a Thue-Morse pattern, made up for the test: sums of powers modulo 2**64 don't tell them apart.
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    texts = [word, word.translate(str.maketrans("ab", "ba")), word[:40], word[8:48]]
    ids, first = TextEncoder(FILES[0]).encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[first[k] : first[k + 1]].tolist() == Tokenizer.from_file(FILES[0]).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(0)
    for count in (0, 1, 9, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 3):
        ids = rng.integers(0, 2**32, count, dtype=np.uint32)
        index, planes = token_files.pack(ids, bits)
        assert np.array_equal(token_files.unpack(index, planes, count, bits), ids)


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 50)
    rows = [(k * 7 % 31, t) for k, t in enumerate(TEXTS * 2)] + [(None, "no id")]
    path = str(tmp_path / uuid.uuid4().hex)
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id LONG, text STRING").repartition(5), path, FILES[0], 2)
    got = token_files.read_token_files(spark, path).mapInArrow(
        token_files.ids_crc32, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    plain, expected, at = Tokenizer.from_file(FILES[0]), [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == expected


def test_bins_hold_every_piece_once_and_are_no_larger_than_needed():
    rng = np.random.default_rng(2)
    pieces = rng.integers(1, 101, 500).tolist()
    bins = pack_lengths(pieces, (25, 50, 100), cost=1)
    assert sorted(k for _, members in bins for k in members) == list(range(500))
    for size, members in bins:
        used = sum(pieces[k] for k in members)
        assert used <= size and size == min(s for s in (25, 50, 100) if s >= used)
    assert sum(pieces) / sum(size for size, _ in bins) > 0.97


def test_packed_documents_cover_all_tokens(spark):
    rows = list(enumerate(TEXTS)) + [(None, "x"), (0, "again"), (None, None)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id LONG, text STRING"), FILES[0], (64, 256)).toPandas()
    plain = Tokenizer.from_file(FILES[0])
    assert packed["n_tokens"].sum() == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    for _, group in packed.groupby("bin_id"):
        group = group.sort_values("bin_start")
        assert (group["bin_start"].to_numpy() == np.cumsum(group["n_tokens"]) - group["n_tokens"]).all()
        assert group["n_tokens"].sum() <= group["bin_length"].iat[0]
    long = packed[packed["doc_id"] == 12].sort_values("piece")
    assert long["start"].tolist() == [256 * k for k in range(len(long))] and len(long) == 12
    assert pack_documents(spark.createDataFrame([], "doc_id LONG, text STRING"), FILES[0]).collect() == []


def test_sequences_hold_the_ids_of_all_documents(spark):
    rows = [(k, " ".join(f"word{k} is, {j}" for j in range(k * 7 % 90))) for k in range(60)] + [(70, None), (None, "x"), (3, "again")]
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    tokenizer, found = Tokenizer.from_file(FILES[0]), {}
    for r in pack_sequences(frame, FILES[0], 2, (64, 256)).collect():
        assert len(r.ids) == sum(p.n_tokens for p in r.pieces) <= r.bin_length and r.bin_length in (64, 256)
        for p in r.pieces:
            found.setdefault((p.doc_id, p.start), []).append(r.ids[p.bin_start : p.bin_start + p.n_tokens])
    want = {}
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for k in range(0, len(ids), 256):
            want.setdefault((i, k), []).append(ids[k : k + 256])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
