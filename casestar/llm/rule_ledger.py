"""Quality rules evaluated once a document and kept as bits, so that policies can change without reading texts again.

``write_ledger`` measures every text and sets one bit of ``failures`` for each
rule it fails.  A policy is a named, versioned set of rules; ``apply_policy``
and ``ablation`` read only the bits, never the texts.  Everything is a DataFrame
expression; no text reaches Python and no row leaves its partition.

A null text counts as an empty one and has no words.  Rows that repeat an id
are judged each for itself, and other columns of the caller pass through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 5
# ASCII characters that are neither white space nor letters; characters beyond ASCII count as letters.
_NO_LETTER = r"[\x00-\x08\x0E-\x1F!-@\[-`{-\x7F]"

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
)

# What fails a rule, by measurement.  A rule's bit is its place in this list; new rules go to the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 15 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "capitals": lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"],
    "letterless_words": lambda m: 100 * m["n_letterless_words"] > 20 * m["n_words"],
}
BASE = ("few_words", "repeated_windows")
# A policy removes what fails any of its rules.  Published policies stay as they are; changes get a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE,
    "web-1": (*BASE, "symbols", "repeated_lines"),
    "web-2": tuple(RULES),
}


def rule_bits(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def _windows(words: Column, of: Callable[[list[Column], Column], Column]) -> Column:
    """``of(words, position)`` for each window of consecutive words; none if there are fewer."""
    starts = F.when(F.size(words) >= WINDOW, F.slice(words, 1, F.size(words) - (WINDOW - 1))).otherwise(F.array().cast("array<string>"))
    return F.transform(starts, lambda first, at: of([first, *[F.get(words, at + k) for k in range(1, WINDOW)]], at))


def _covered_words(windows: Column) -> Column:
    """How many words lie in windows found twice or more; ``windows`` has (text, at) in order."""

    def repeated(window: Column, at: Column) -> Column:
        beside = [F.get(windows, at + step)["text"] == window["text"] for step in (-1, 1)]
        return F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

    places = F.array_sort(F.transform(F.filter(windows, repeated), lambda window: window["at"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda done, at: F.struct((done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last")),
    )["words"]


def write_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measured`` (a struct of all measurements) and ``failures`` (a bit for each failed rule, long).

    Hashes of the windows only tell which documents repeat any; windows are
    compared as text.
    """
    taken = {*documents.columns, text}
    words, lines, hashes, windows = (_free(name, taken) for name in ("words", "lines", "hashes", "windows"))
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(whole, F.lit(WHITE_SPACE))
    staged = (
        documents.withColumn(words, F.when(bare != "", F.split(bare, r"[\t-\r ]+")).otherwise(F.array().cast("array<string>")))
        .withColumn(lines, F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""))
        .withColumn(hashes, _windows(F.col(words), lambda window, _: F.xxhash64(*window)))
    )
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    texts = _windows(F.col(words), lambda window, at: F.struct(F.concat_ws(" ", *window).alias("text"), at.alias("at")))
    staged = staged.withColumn(windows, F.when(repeats, F.sort_array(texts)))
    measured = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(F.col(windows).isNotNull(), _covered_words(F.col(windows))).otherwise(0),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(whole, F.lit("[A-Z]")),
        "n_letterless_words": F.regexp_count(whole, F.lit(rf"(?:^|[\t-\r ]){_NO_LETTER}++(?=[\t-\r ]|$)")),
    }
    ledger = staged.withColumn("measured", F.struct(*[measured[name].cast("long").alias(name) for name in MEASUREMENTS]))
    bits = [F.when(fails(F.col("measured")), 1 << place).otherwise(0) for place, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return ledger.withColumn("failures", failures.cast("long")).drop(words, lines, hashes, windows)


def _free(name: str, taken: set[str]) -> str:
    """``name``, with underscores until no column has it."""
    while name.lower() in {column.lower() for column in taken}:
        name = f"_{name}"
    return name


def fails_policy(policy: str, failures: str = "failures") -> Column:
    """Whether the bits fail any rule of a policy."""
    return F.col(failures).bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) != 0


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The rows of a ledger that a policy keeps."""
    return ledger.where(~fails_policy(policy))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: one row per rule.

    ``failed`` rows fail it, ``only_here`` fail no other rule of the policy and
    would come back without it, and ``removed`` are removed by the whole
    policy.  Rows are counted by their bits first, so what is unfolded by
    rule has at most one row per combination of failures.
    """
    named = F.col("failures").bitwiseAND(F.lit(rule_bits(POLICIES[policy])))
    counted = ledger.groupBy(named.alias("bits")).agg(F.count("*").alias("rows"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(rule_bits((rule,))).alias("bit")) for rule in POLICIES[policy]])
    unfolded = counted.select("bits", "rows", F.explode(rules).alias("r")).select("bits", "rows", "r.*")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return unfolded.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        total(F.col("bits") == F.col("bit")).alias("only_here"),
        total(F.col("bits") != 0).alias("removed"),
    )
