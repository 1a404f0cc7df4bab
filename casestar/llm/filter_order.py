"""What each of several filters removes in every order they can be applied in.

A document fails a filter or not whatever the order, so documents are counted
by their combination of failures first: at most ``2 ** 5`` cells for each part
of the corpus.  Each cell is then folded across all orders with SQL array
functions, which gives one struct of counts for each order and step, and the
cells of a part are merged by elementwise sums.  Texts are read once and only
their digests are shuffled.

A null text counts as an empty one and a null source as the empty string.
Documents without a label are neither good nor toxic; where labels repeat an
id, one good (or toxic) label suffices.  A null id comes before all others.  Of
rows that repeat id and text, one counts as the first copy.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
# Short (A), repetitive (B), capitals (C), symbols (D), and a copy of an earlier document's text (E).
FILTERS = "ABCDE"
COPY = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(bare != "", F.split(bare, r"[\t-\r ]+")).otherwise(F.array().cast("array<string>"))

    def judge(words: Column) -> Column:
        fails = {
            "A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            "D": text.rlike(r"[#$%&*|]"),
        }
        return sum((F.when(failed, _bit(name)).otherwise(0) for name, failed in fails.items()), F.lit(0))

    return F.transform(F.array(words), judge)[0]


def count_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail exactly which filters: (part, failures, rows, good, toxic).

    Equal texts are counted before they meet, so a text with very many copies
    is a few rows.  All copies count as failing the filter for copies, and
    then the first one of each text is moved to the cell without that failure.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    judged = documents.select(
        "doc_id",
        F.coalesce(F.col("source"), F.lit("")).alias("part"),
        text_failures(text).alias("failures"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    marked = judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    cell = ["part", "failures", "good", "toxic"]
    equal = marked.groupBy("digest", *cell).agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("doc_id"), F.every(F.col("doc_id").isNotNull()).alias("known")
    )
    order = F.struct("known", "doc_id", *cell)
    first = equal.groupBy("digest").agg(F.min_by(F.struct(*cell), order).alias("cell")).select("cell.*")
    copies = F.col("failures") + _bit(COPY)
    moves = F.array(
        F.struct(F.col("failures").alias("failures"), F.lit(1).alias("rows")),
        F.struct(copies.alias("failures"), F.lit(-1).alias("rows")),
    )
    moved = first.select("part", "good", "toxic", F.inline(moves))
    counted = equal.select("part", "good", "toxic", copies.alias("failures"), "rows").unionByName(moved)
    return counted.groupBy("part", "failures").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * F.col("good")).alias("good"),
        F.sum(F.col("rows") * F.col("toxic")).alias("toxic"),
    )


def _fold(order: Column) -> Column:
    """What happens to the documents of a cell at each step of an order (an array of the filters' bits)."""
    failures, none = F.col("failures"), F.lit(0).cast("long")
    counts = f"array<struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>>"

    def step(state: Column, bit: Column) -> Column:
        fails, gone = failures.bitwiseAND(bit) != 0, failures.bitwiseAND(state["before"]) != 0
        here = fails & ~gone
        done = F.struct(
            F.when(~fails & ~gone, F.col("rows")).otherwise(none).alias("kept"),
            F.when(here, F.col("rows")).otherwise(none).alias("removed"),
            F.when(fails & gone, F.col("rows")).otherwise(none).alias("redundant"),
            F.when(failures == bit, F.col("rows")).otherwise(none).alias("unique_fails"),
            F.when(here, F.col("good")).otherwise(none).alias("good_lost"),
            F.when(here, F.col("toxic")).otherwise(none).alias("toxic_lost"),
        )
        return F.struct(state["before"].bitwiseOR(bit).alias("before"), F.concat(state["steps"], F.array(done)).alias("steps"))

    start = F.struct(F.lit(0).alias("before"), F.array().cast(counts).alias("steps"))
    return F.aggregate(order, start, step)["steps"]


def _add(total: Column, more: Column) -> Column:
    return F.zip_with(total, more, lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS]))


def audit_orders(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for each part, order of the filters and step.

    Takes ``doc_id``, ``text`` and ``source`` of documents and ``doc_id``,
    ``quality`` and ``toxic`` of labels.  Returns ``part``, ``filter_order``,
    ``step`` (from 1), the documents ``kept`` after the step, ``removed`` at it,
    ``redundant`` (failing its filter but removed earlier) and
    ``unique_fails`` (failing no other filter), the good and toxic ones among
    the removed, and ``shapley``: what the step's filter removes over all orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = F.array(*[F.array(*[F.lit(_bit(name)) for name in order]) for order in orders])
    cells = count_cells(documents, labels).select("part", F.flatten(F.transform(bits, _fold)).alias("steps"))
    merged = cells.groupBy("part").agg(F.collect_list("steps").alias("cells")).select(
        "part", F.aggregate(F.slice("cells", F.lit(2), F.size("cells")), F.col("cells")[0], _add).alias("steps")
    )
    names = F.array(*map(F.lit, orders))
    at = F.col("at")
    steps = merged.select("part", F.posexplode("steps").alias("at", "counts")).select(
        "part",
        F.get(names, (at / len(FILTERS)).cast("int")).alias("filter_order"),
        (at % len(FILTERS) + 1).alias("step"),
        "counts.*",
    )
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(same_filter))
