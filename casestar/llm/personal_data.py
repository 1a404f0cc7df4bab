"""Personal data in texts: fixed formats, keys, and identifiers found by the labels they stand behind.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed
formats, and long hexadecimal or mixed runs have the shape of keys (kind
``id``).  They are also the seeds for identifiers without such a form.  The last
word before a seed and the last two are lexical patterns, with a separator
behind them (``card no:``, ``contact = "``) or without (``customer``), and Spark
scores the graph of patterns and the values behind them.  A pattern is trusted
as far as its values are, a value that is no seed as far as its patterns are, in
as many rounds as find anything new.  Patterns that at least ``LEAST_VALUES`` different trusted
values support, seeds or found in an earlier round, and whose score reaches ``TRUSTED`` mark the values behind them as
identifiers (kind ``id``), whatever they look like.

Words without a separator stand before much else, so every plain word behind
them counts against them.  This takes a second pass over the texts, for the
patterns that would be trusted otherwise.

Positions count characters, ends are exclusive.  Null texts are empty and have
no spans; rows that repeat an id are searched one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.session import materialize

KINDS = ("email", "ip", "card", "phone", "id")
LEAST_VALUES = 3
TRUSTED = 0.6
# Trusted labels a worker holds at a time; more of them take more passes over the texts.
SLICE_PATTERNS = 200_000
_ID = KINDS.index("id")

# A match can only begin where its first run begins, unless a match has just ended there.
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_FROM_START = re.compile(rf"(?<!{_LOCAL}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LABEL = re.compile(r"(?:([^\W\d_]{1,30})[ _-])?(?<![^\W\d_])([^\W\d_]{1,30})(?: ?([:=#]) ?[\"'(<]?| [\"'(<]?)$")
# A run of identifier characters with a digit, without the punctuation around it.
_VALUE = re.compile(
    r"(?<![A-Za-z0-9@._+-])[@._+-]*+(?=[A-Za-z@._+-]*+[0-9])([A-Za-z0-9]++(?:[@._+-]++[A-Za-z0-9]++)*+)"
)
# A word, and two words, before one that is no identifier, such as an address that begins with letters.
_PLAIN_NEXT = r"(?=[^\W\d_])(?![A-Za-z._+-]*+[0-9@])"
_WORD_BEFORE = re.compile(rf"(?<![^\W\d_])([^\W\d_]++) {_PLAIN_NEXT}")
_WORDS_BEFORE = re.compile(rf"(?<![^\W\d_])([^\W\d_]++)[ _-](?=([^\W\d_]++) {_PLAIN_NEXT})")
_RUN = re.compile(r"[A-Za-z0-9]{24,}+")
_HEX = re.compile(r"[0-9A-Fa-f]{32,}+")
_LABEL_REACH = 72

_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while found := _EMAIL.match(text, at) or _EMAIL_FROM_START.search(text, at):
        yield found.span()
        at = found.end()


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c not in " -"]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed formats in order; kinds may overlap."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if _is_phone(m[0])] if "+" in text else []
    return sorted(found)


def _is_key(text: str) -> bool:
    """Whether a run of letters and digits in ``text`` is long hexadecimal or mixes cases and digits like a key."""
    for m in _RUN.finditer(text):
        run = m[0]
        if _HEX.fullmatch(run):
            if not run.isdigit():
                return True
        elif run.upper() != run != run.lower() and len(re.findall("[0-9]+", run)) >= 3:
            return True
    return False


def _other_values(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """Values with a digit that lie in none of ``spans`` (in order), and whether they are keys."""
    at = reach = 0
    for m in _VALUE.finditer(text):
        a, b = m.span(1)
        while at < len(spans) and spans[at][0] <= a:
            reach = max(reach, spans[at][2])
            at += 1
        if b - a >= 6 and b > reach:
            yield a, b, _is_key(text[a:b])


def _patterns(text: str, at: int) -> list[str]:
    """The last word before ``at`` and the last two, with the mark ``:`` if a separator is behind them."""
    label = _LABEL.search(text[max(0, at - _LABEL_REACH) : at])
    if not label:
        return []
    mark = ":" if label[3] else ""
    last = label[2].lower()
    return [last + mark] + ([f"{label[1].lower()} {last}{mark}"] if label[1] else [])


def _text_links(text: str) -> Iterator[dict]:
    """Each pattern with the value behind it."""
    spans = base_spans(text)
    for a, b, seed in [*((a, b, True) for a, _, b in spans), *_other_values(text, spans)]:
        for pattern in _patterns(text, a):
            yield {"pattern": pattern, "value": text[a:b], "seed": seed}


def _promising(texts: pa.Array) -> np.ndarray:
    """Places of the texts that can hold personal data at all."""
    found = pc.or_(pc.match_substring(texts, "@"), pc.match_substring_regex(texts, "[0-9]")).fill_null(False)
    return np.flatnonzero(found.to_numpy(zero_copy_only=False))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of all texts."""
    for batch in batches:
        texts = batch.column("text")
        near = []
        for k in _promising(texts):
            near += _text_links(texts[k].as_py())
        yield pa.RecordBatch.from_pylist(near, _LINKS_ARROW)


def _count_plain(patterns: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often a plain word stands behind each of ``patterns`` in a task's texts."""

    def count_behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = patterns.value
        in_pairs = any(" " in pattern for pattern in wanted)
        found: Counter[str] = Counter()
        for batch in batches:
            words: Counter[str | tuple[str, str]] = Counter()
            for text in batch.column("text"):
                whole = text.as_py() or ""
                words.update(_WORD_BEFORE.findall(whole))
                if in_pairs:
                    words.update(_WORDS_BEFORE.findall(whole))
            for word, count in words.items():
                pattern = (word if isinstance(word, str) else " ".join(word)).lower()
                if pattern in wanted:
                    found[pattern] += count
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["pattern", "plain"])

    return count_behind


_LINKS_ARROW = pa.schema([("pattern", pa.string()), ("value", pa.string()), ("seed", pa.bool_())])
_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def trusted_patterns(links: DataFrame, plain: DataFrame | None = None) -> DataFrame:
    """Labels that mark personal data, from distinct ``pattern`` and ``value`` and whether the value is a ``seed``.

    A pattern's score is the mean trust in its different values, with one
    doubtful value added, and each of its ``plain`` words counts as one more
    without any trust.  A value's trust is 1 for seeds and otherwise the chance
    that not all of its trusted patterns are wrong.  Values whose trust reaches
    ``TRUSTED`` support further patterns in the next round.  Trust only grows
    from round to round; the last round is the first that changes nothing.
    """
    trust = links.withColumn("trust", F.col("seed").cast("double"))
    doubtful = F.col("values") + 1
    before = None
    while True:
        support = F.sum((F.col("trust") >= TRUSTED).cast("int"))
        scores = trust.groupBy("pattern").agg(F.sum("trust").alias("trust"), F.count("*").alias("values"), support.alias("support"))
        scores = scores.where(F.col("support") >= LEAST_VALUES)
        if plain is not None:
            scores = scores.join(plain, "pattern", "left")
            doubtful = F.col("values") + 1 + F.coalesce("plain", F.lit(0))
        scores = scores.select("pattern", (F.col("trust") / doubtful).alias("score")).where(F.col("score") >= TRUSTED)
        scores = materialize(scores, "label-scores")
        state = scores.agg(F.count("*"), F.round(F.sum("score"), 3)).first()
        if state == before or state[0] == 0:
            return scores.select("pattern")
        before = state
        doubt = F.sum(F.log1p(-F.least("score", F.lit(0.999))))
        values = links.join(scores, "pattern").groupBy("value").agg((1 - F.exp(doubt)).alias("found"))
        found = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0)))
        trust = links.join(values, "value", "left").withColumn("trust", found)


def _all_spans(texts: pa.Array, earlier: pa.Array, trusted: frozenset[str]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """``(place, spans)`` of the texts with personal data; ``earlier`` has spans that other labels gave."""
    for k in _promising(texts):
        text = texts[k].as_py()
        base = base_spans(text)
        spans = {(s["start"], s["kind"], s["end"]) for s in earlier[k].as_py() or ()}
        spans.update(base)
        spans.update(
            (a, _ID, b) for a, b, key in _other_values(text, base) if key or not trusted.isdisjoint(_patterns(text, a))
        )
        if spans:
            yield k, sorted(spans)


def _finder(trusted: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(texts))]
        for k, spans in _all_spans(texts, earlier, trusted.value):
            found[k] = [{"start": a, "kind": kind, "end": b} for a, kind, b in spans]
        return pa.array(found, _SPANS_ARROW)

    return find


def _masker(trusted: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf("string")
    def mask(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        masked = texts.to_pylist()
        for k, spans in _all_spans(texts, earlier, trusted.value):
            at, kept = 0, []
            for start, kind, end in spans:
                if start >= at:
                    kept += [masked[k][at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            masked[k] = "".join([*kept, masked[k][at:]])
        return pa.array(masked, texts.type)

    return mask


def _sent(patterns: DataFrame, slice_patterns: int) -> Iterator[Broadcast]:
    """The patterns, broadcast in slices of about ``slice_patterns`` at most; none if there are none."""
    count = patterns.count()
    slices = 1 if count <= slice_patterns else -(-2 * count // slice_patterns)
    for k in range(slices if count else 0):
        part = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(slices)) == k)
        yield patterns.sparkSession.sparkContext.broadcast(frozenset(r.pattern for r in part.toLocalIterator()))


def _search(documents: DataFrame, last_pass: Callable[[Broadcast], Callable[..., Column]], slice_patterns: int) -> DataFrame:
    """``row`` (a document) and ``found``, what ``last_pass`` makes of its text.

    Documents stay where they are; the trusted labels are sent to them, at most
    about ``slice_patterns`` at a time.
    """
    texts = documents.select("text")
    links = texts.mapInArrow(_links, "pattern string, value string, seed boolean")
    graph = materialize(links.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    patterns = trusted_patterns(graph)
    bare = patterns.where(~F.col("pattern").endswith(":"))
    counts = [texts.mapInArrow(_count_plain(some), "pattern string, plain long") for some in _sent(bare, slice_patterns)]
    if counts:
        plain = reduce(DataFrame.union, counts).groupBy("pattern").agg(F.sum("plain").alias("plain"))
        patterns = trusted_patterns(graph, materialize(plain, "plain-words"))
    slices = list(_sent(patterns, slice_patterns)) or [documents.sparkSession.sparkContext.broadcast(frozenset())]
    rows = documents.select(F.struct("*").alias("row"), F.lit(None).cast(_SPANS).alias("found"))
    for k, trusted in enumerate(slices, 1):
        search = last_pass if k == len(slices) else _finder
        rows = rows.withColumn("found", search(trusted)(F.col("row")["text"], F.col("found")))
        if k < len(slices):
            rows = materialize(rows, "personal-data")
    return rows


def find_personal_data(documents: DataFrame, slice_patterns: int = SLICE_PATTERNS) -> DataFrame:
    """All personal data of each document.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``base`` (spans of fixed
    formats) and ``spans`` (these and the identifiers found by their labels),
    each ordered by start and kind.
    """
    found = _search(documents.select("doc_id", "text"), _finder, slice_patterns)
    return found.select(
        F.col("row")["doc_id"].cast("long").alias("doc_id"),
        F.filter("found", lambda s: s["kind"] != _ID).alias("base"),
        F.col("found").alias("spans"),
    )


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def mask_personal_data(documents: DataFrame, slice_patterns: int = SLICE_PATTERNS) -> DataFrame:
    """``documents`` with every span replaced by its kind in angle brackets, all columns kept."""
    masked = _search(documents, _masker, slice_patterns)
    return masked.select(*[(F.col("found") if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])
