"""Split documents into contiguous shards of near-equal size that keep equal texts together.

The order is that of a hash of the text.  Groups are the slices of this order,
``2 ** SLICE_BITS`` of them at most whatever the number of documents, so equal
texts always share a group and the list of group sizes has a fixed bound.  The
smallest capacity for which a greedy pass fills no more than the wanted number
of shards is found by binary search over that list.  No shard exceeds it, and
each is cut near a fair share of what is left, so that all shards are used even
when one group outweighs a share.  Everything is a DataFrame expression; no row is handled in Python.

A null text counts as an empty one.  Rows that repeat an id are placed like any
others.  One text that alone outweighs a fair share makes its shard as large
as itself; the other shards divide the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestar.session import materialize

SLICE_BITS = 16
# Parts of a shard that are numbered on their own, so no shard is numbered in one task.
_NUMBERED_PARTS = 1024


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _latest_fit(sizes: Column, capacity: Column) -> Column:
    """At k - 1, the first slice from which all that follows fits in k shards; shorter if fewer shards hold everything."""
    start = F.struct(F.lit(0).cast("long").alias("filled"), F.lit(0).alias("last"), F.array().cast("array<int>").alias("firsts"))

    def place(state: Column, group: Column) -> Column:
        fits = state["filled"] + group["size"] <= capacity
        return F.struct(
            F.when(fits, state["filled"] + group["size"]).otherwise(group["size"]).alias("filled"),
            group["slice"].alias("last"),
            F.when(fits, state["firsts"]).otherwise(F.concat(state["firsts"], F.array(state["last"]))).alias("firsts"),
        )

    return F.aggregate(F.reverse(sizes), start, place)["firsts"]


def _heavy_groups(sizes: Column, shards: int) -> Column:
    """Groups larger than a fair share of what the larger ones leave, with the bytes ``before`` them."""
    whole = F.struct(_total(sizes).alias("left"), F.lit(shards).alias("shards"), F.lit(None).cast("long").alias("least"))

    def part(state: Column, size: Column) -> Column:
        heavy = size * state["shards"] > state["left"]
        rest = F.struct((state["left"] - size).alias("left"), (state["shards"] - 1).alias("shards"), size.alias("least"))
        return F.when(heavy & (state["shards"] > 1), rest).otherwise(state)

    largest = F.slice(F.sort_array(F.transform(sizes, lambda g: g["size"]), asc=False), 1, shards)
    found = F.array().cast("array<struct<before: bigint, size: bigint>>")

    def list_heavy(least: Column) -> Column:
        def place(state: Column, group: Column) -> Column:
            one = F.array(F.struct(state["done"].alias("before"), group["size"].alias("size")))
            heavy = F.coalesce(group["size"] >= least, F.lit(False))
            return F.struct(
                (state["done"] + group["size"]).alias("done"),
                F.when(heavy, F.concat(state["heavy"], one)).otherwise(state["heavy"]).alias("heavy"),
            )

        return F.aggregate(sizes, F.struct(F.lit(0).cast("long").alias("done"), found.alias("heavy")), place)["heavy"]

    return _bind(F.aggregate(largest, whole, part)["least"], list_heavy)


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, group: total + group["size"])


def _goal(done: Column, left: Column, heavy: Column, total: Column) -> Column:
    """Where the shard that begins behind ``done`` bytes should end, with ``left`` shards for all that follows.

    A heavy group is a shard of its own; the stretch up to the next one is
    divided into as many equal shards as its part of the light bytes asks for.
    """

    def aim(ahead: Column) -> Column:
        stretch = F.coalesce(F.get(ahead, F.lit(0))["before"], total) - done
        light = total - done - _total(ahead)
        count = F.greatest(F.lit(1.0), F.round(stretch * (left - F.size(ahead)) / F.greatest(light, F.lit(1))))
        return F.when(stretch == 0, F.get(ahead, F.lit(0))["size"].cast("double")).otherwise(stretch / count) + done

    return _bind(F.filter(heavy, lambda g: g["before"] >= done), aim)


def _cuts(sizes: Column, capacity: Column, shards: int) -> Column:
    """First slices of the shards: none exceeds ``capacity``, and all are used if there are as many groups."""

    def cut(known: Column) -> Column:
        heavy, total, firsts = known["heavy"], known["total"], known["firsts"]
        zero = F.lit(0).cast("long")
        start = F.struct(
            zero.alias("done"),
            zero.alias("opened"),
            F.lit(0).alias("seen"),
            _goal(zero, F.lit(shards), heavy, total).alias("goal"),
            F.array(F.lit(0)).alias("cuts"),
        )

        def place(state: Column, group: Column) -> Column:
            done, left = state["done"], shards - F.size(state["cuts"])
            full = done - state["opened"] + group["size"] > capacity
            near = done + group["size"] / 2 >= state["goal"]
            few = F.size(sizes) - state["seen"] <= left
            rest_fits = group["slice"] >= F.coalesce(F.get(firsts, left - 1), F.lit(0))
            ends = (state["seen"] > 0) & (left > 0) & (full | ((near | few) & rest_fits))
            return F.struct(
                (done + group["size"]).alias("done"),
                F.when(ends, done).otherwise(state["opened"]).alias("opened"),
                (state["seen"] + 1).alias("seen"),
                F.when(ends, _goal(done, left, heavy, total)).otherwise(state["goal"]).alias("goal"),
                F.when(ends, F.concat(state["cuts"], F.array(group["slice"]))).otherwise(state["cuts"]).alias("cuts"),
            )

        return F.aggregate(sizes, start, place)["cuts"]

    known = F.struct(
        _heavy_groups(sizes, shards).alias("heavy"), _total(sizes).alias("total"), _latest_fit(sizes, capacity).alias("firsts")
    )
    return _bind(known, cut)


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """How many shards the greedy pass opens at ``capacity``."""
    start = F.struct(F.lit(0).cast("long").alias("filled"), F.lit(1).alias("shards"))

    def place(state: Column, group: Column) -> Column:
        fits = state["filled"] + group["size"] <= capacity
        return F.struct(
            F.when(fits, state["filled"] + group["size"]).otherwise(group["size"]).alias("filled"),
            F.when(fits, state["shards"]).otherwise(state["shards"] + 1).alias("shards"),
        )

    return F.aggregate(sizes, start, place)["shards"]


def shard_cuts(groups: DataFrame, shards: int) -> DataFrame:
    """Cut ordered groups (``slice`` int, ``size`` long) so that the largest shard is as small as can be and the others even.

    Returns one row with ``capacity`` and ``cuts``, the first slice of each
    shard.  The search halves the range between the larger of the largest
    group and a fair share, and the total.
    """
    listed = groups.agg(
        F.sort_array(F.collect_list(F.struct("slice", "size"))).alias("sizes"),
        F.greatest(F.max("size"), F.ceil(F.sum("size") / shards)).cast("long").alias("low"),
        F.sum("size").cast("long").alias("high"),
    )

    def search(sizes: Column) -> Column:
        def halve(state: Column, _: Column) -> Column:
            middle = state["low"] + F.shiftright(state["high"] - state["low"], 1)
            enough = F.when(_shards_needed(sizes, middle) <= shards, F.struct(state["low"].alias("low"), middle.alias("high")))
            more = F.struct((middle + 1).alias("low"), state["high"].alias("high"))
            return F.when(state["low"] >= state["high"], state).otherwise(enough.otherwise(more))

        found = F.aggregate(F.sequence(F.lit(1), F.lit(63)), F.struct("low", "high"), halve)["high"]
        return _bind(found, lambda capacity: F.struct(capacity.alias("capacity"), _cuts(sizes, capacity, shards).alias("cuts")))

    return listed.select(_bind(F.col("sizes"), search).alias("found")).select("found.*")


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``size`` (bytes of the
    text plus one), ``text_crc32``, ``shard`` and ``slot``, the document's
    place in its shard, counted from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - SLICE_BITS).cast("int").alias("slice"),
            F.pmod(F.xxhash64("doc_id"), F.lit(_NUMBERED_PARTS)).cast("int").alias("part"),
        ),
        "sized-documents",
    )
    cuts = shard_cuts(sized.groupBy("slice").agg(F.sum("size").alias("size")), shards)
    bounds = cuts.select(F.posexplode("cuts").alias("shard", "first")).withColumn(
        "last", F.lead("first", 1, 1 << SLICE_BITS).over(Window.partitionBy(F.lit(0)).orderBy("shard")) - 1
    )
    slices = bounds.select("shard", F.explode(F.sequence("first", "last")).alias("slice")).where("first <= last")
    placed = materialize(sized.join(F.broadcast(slices), "slice"), "placed-documents")

    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part")
    offsets = counts.select("shard", "part", (F.sum("rows").over(before) - F.col("rows")).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )
