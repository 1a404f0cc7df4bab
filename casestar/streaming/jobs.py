"""Streaming jobs.  Each ``start_*``/``run_*`` takes a streaming DataFrame and
folders under shared storage; each ``*_result`` reads the job's output back
as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.functions.dates import parse_report_date
from casestar.operators.common import to_long
from casestar.operators.known_keys import mark_known
from casestar.operators.revisions import normalized_revisions, winning_revisions
from casestar.session import materialize
from casestar.sources import feed
from casestar.sources.buckets import BucketedTable
from casestar.spec import FEED_COLUMNS, LAKE_COLUMNS, MEASURES
from casestar.streaming.sinks import read_batches, run_until_done, write_batch

LAKE_DDL = (
    "report_id BIGINT, unit_id BIGINT, tanggal STRING, kode_prov STRING, nama_prov STRING, "
    "kode_kab STRING, nama_kab STRING, "
    + ", ".join(f"{m} BIGINT" for m in MEASURES)
    + ", received_at TIMESTAMP, catatan STRING"
)
FEED_DDL = "file_id BIGINT, file_name STRING, received_at TIMESTAMP, body STRING"
REVISION_DDL = (
    "revision_id BIGINT, report_id BIGINT, status STRING, new_total BIGINT, "
    "revised_at TIMESTAMP, reason STRING"
)
# What set a corrected measure.
VERSION = "struct<revised_at: timestamp, revision_id: bigint, new_total: bigint>"
# Buckets of the tables that batches change; totals are bounded by days and districts, reports are not.
TOTALS_BUCKETS = 16
REPORT_BUCKETS = 256


def read_landing(
    spark: SparkSession, folder: str, ddl: str, batch_bytes: int = 64 << 30, files_per_batch: int | None = None
) -> DataFrame:
    """A Parquet landing folder as a stream, oldest files first.

    A micro-batch takes files of about ``batch_bytes``, or ``files_per_batch``
    files where that is given; size the bytes to what the cluster holds at once.
    """
    reader = spark.readStream.schema(ddl)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


# Feed ingest
def run_feed_ingest(files: DataFrame, out_root: str, checkpoint: str) -> None:
    """Append accepted records of each new file to the lake, exactly once.

    A repeated file_id is dropped by streaming de-duplication (keyed state in
    the checkpoint); rejected records and unreadable files go to quarantine.
    The judged records of a batch are written first, so that its bodies are
    parsed once for all three outputs and need not be kept.
    """
    unique = files.dropDuplicates(["file_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        judged = materialize(feed.judge_distinct(batch), "feed-records")
        accepted = judged.where("record_index IS NOT NULL AND reason IS NULL").select("row.*", "file_id", "received_at")
        rejected = judged.where("reason IS NOT NULL").select("file_id", "record_index", "report_id", "reason", "fields")
        unreadable = judged.where(F.col("parse_status").isin("invalid_json", "no_content")).select(
            "file_id", "file_name", "received_at", "parse_status"
        )
        write_batch(accepted, f"{out_root}/lake", batch_id)
        write_batch(rejected, f"{out_root}/quarantine_records", batch_id)
        write_batch(unreadable, f"{out_root}/quarantine_files", batch_id)

    run_until_done(unique, process, checkpoint)


def feed_ingest_result(spark: SparkSession, out_root: str) -> DataFrame:
    ddl = ", ".join(f"{c} {'BIGINT' if c not in ('tanggal', 'kode_prov', 'nama_prov', 'kode_kab', 'nama_kab', 'catatan') else 'STRING'}" for c in FEED_COLUMNS)
    lake = read_batches(spark, f"{out_root}/lake", ddl + ", file_id BIGINT, received_at TIMESTAMP")
    return lake.drop("batch_id")


# Report de-duplication
def run_report_dedupe(reports: DataFrame, target: str, checkpoint: str) -> None:
    """Emit each report_id on first arrival; later copies are dropped.

    Keyed streaming state remembers every report id seen, so copies arriving
    months apart are still recognised; the Parquet file sink commits each
    batch exactly once through its metadata log.
    """
    query = (
        reports.dropDuplicates(["report_id"])
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def report_dedupe_result(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*LAKE_COLUMNS)


# Daily district totals, upserted
def run_district_daily_upsert(reports: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep the totals per (date text, district) in ``out_root/totals``, right after every batch.

    The running totals are keyed streaming state; each batch puts the current
    totals of the groups it changed in the place of the old ones.  They are
    whole totals, not differences, so a batch that is run again changes nothing.
    """
    totals = (
        reports.where(F.col("kode_kab").isNotNull() & F.col("tanggal").isNotNull())
        .groupBy(F.col("tanggal").alias("date"), F.col("kode_kab").alias("district_id"))
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        target = _district_totals(batch.sparkSession, out_root)
        if batch_id == 0:
            target.create(batch)
        else:
            target.upsert(batch)

    run_until_done(totals, process, checkpoint, output_mode="update", reused=True)


def _district_totals(spark: SparkSession, out_root: str) -> BucketedTable:
    return BucketedTable(spark, f"{out_root}/totals", ["date", "district_id"], TOTALS_BUCKETS)


def district_daily_upsert_result(spark: SparkSession, out_root: str) -> DataFrame:
    current = _district_totals(spark, out_root).read()
    return to_long(current, ["date", "district_id"], with_case_id=True).select(
        "date", "district_id", "case_id", "total"
    )


# Daily totals that close a week after the day
def _utc_day(time: Column) -> Column:
    """Days from 1970-01-01 to the UTC day of a timestamp."""
    return F.floor(F.unix_seconds(time) / 86400).cast("int")


def run_daily_totals_with_lateness(
    reports: DataFrame, out_root: str, checkpoint: str, close_after_days: int = 8
) -> None:
    """On-time reports (received before the start of report_date + ``close_after_days``
    in UTC, whatever the session's time zone) are summed per (report_date, district); later ones are dropped and counted.

    Each batch stores its partial sums and late counts; a day's totals are
    emitted to ``closed`` once the stream's arrival time passes its limit.  The
    reports of a batch are read once, for sums from which all else is taken.
    """
    unique = reports.select("report_id", "tanggal", "kode_kab", "received_at", *MEASURES).dropDuplicates(["report_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.select(
            parse_report_date(F.col("tanggal")).alias("report_date"),
            F.col("kode_kab").alias("district_id"),
            _utc_day(F.col("received_at")).alias("arrived"),
            *MEASURES,
        )
        on_time = F.col("arrived") < F.unix_date("report_date") + close_after_days
        sums = dated.groupBy("report_date", "district_id", on_time.alias("on_time")).agg(
            *[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("reports"), F.max("arrived").alias("arrived")
        )
        sums = materialize(sums, "arrived-totals")
        placed = sums.where("report_date IS NOT NULL AND district_id IS NOT NULL")
        partial = placed.where("on_time").select("report_date", "district_id", *MEASURES, "reports")
        late = placed.where("NOT on_time").select("report_date", "district_id", F.col("reports").alias("late"))
        mark = sums.agg(F.max("arrived").alias("arrived_until"))
        write_batch(partial, f"{out_root}/partials", batch_id)
        write_batch(late, f"{out_root}/late", batch_id)
        write_batch(mark, f"{out_root}/marks", batch_id)
        # Emit days whose limit passed by this batch's arrival mark and not before.
        marks = spark.read.parquet(f"{out_root}/marks").where(F.col("batch_id") <= batch_id)
        now, before = marks.agg(F.max("arrived_until"), F.max(F.when(F.col("batch_id") < batch_id, F.col("arrived_until")))).first()
        # A range on the date column lets the scan skip other row groups.
        closes = F.col("report_date") <= F.date_from_unix_date(F.lit(now - close_after_days))
        if before is not None:
            closes &= F.col("report_date") > F.date_from_unix_date(F.lit(before - close_after_days))
        closing = (
            spark.read.parquet(f"{out_root}/partials")
            .where((F.col("batch_id") <= batch_id) & closes)
            .groupBy("report_date", "district_id")
            .agg(*[F.sum(m).alias(m) for m in MEASURES])
        )
        write_batch(closing, f"{out_root}/closed", batch_id)

    run_until_done(unique, process, checkpoint)


def daily_totals_with_lateness_result(spark: SparkSession, out_root: str) -> DataFrame:
    """All pairs with an on-time report: totals and late counts so far."""
    sums_ddl = "report_date DATE, district_id STRING, " + ", ".join(f"{m} BIGINT" for m in MEASURES) + ", reports BIGINT"
    partials = read_batches(spark, f"{out_root}/partials", sums_ddl)
    late = (
        read_batches(spark, f"{out_root}/late", "report_date DATE, district_id STRING, late BIGINT")
        .groupBy("report_date", "district_id")
        .agg(F.sum("late").alias("late"))
    )
    wide = partials.groupBy("report_date", "district_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    long = to_long(wide, ["report_date", "district_id"])
    return long.join(late, ["report_date", "district_id"], "left").select(
        "report_date",
        "district_id",
        "status",
        "total",
        F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late"),
    )


# Corrections
def run_revision_stream(
    revisions: DataFrame, lake: DataFrame, out_root: str, checkpoint: str, buckets: int = REPORT_BUCKETS
) -> None:
    """Merge each batch of corrections into ``out_root/reports``; rejected ones go to ``out_root/rejected``.

    The first batch writes the reports of ``lake`` there.  Beside each measure
    the table keeps the version that set it, and a later version only gives way
    to a larger (revised_at, revision_id).  The values therefore do not depend on
    arrival order, batch split or duplicates, and only buckets with corrected
    reports are written.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        target = _corrected_reports(batch.sparkSession, out_root, buckets)
        if batch_id == 0:
            unrevised = [F.lit(None).cast(VERSION).alias(f"w__{m}") for m in MEASURES]
            target.create(lake.select("report_id", *MEASURES, *unrevised), distinct=True)
        known = mark_known(target.read().select("report_id"), batch, ["report_id"]).where("_known")
        revs = normalized_revisions(batch).join(known, "report_id", "left")
        reason = F.when(F.col("_known").isNull(), "unknown_report").when(~F.col("measure").isin(*MEASURES), "unknown_status")
        judged = revs.withColumn("rejected", reason)
        write_batch(
            judged.where("rejected IS NOT NULL").select("revision_id", "report_id", "status", F.col("rejected").alias("reason")),
            f"{out_root}/rejected",
            batch_id,
        )
        target.merge(winning_revisions(judged.where("rejected IS NULL").select(*batch.columns)), _take_later_versions)

    run_until_done(revisions, process, checkpoint, reused=True)


def _corrected_reports(spark: SparkSession, out_root: str, buckets: int = REPORT_BUCKETS) -> BucketedTable:
    return BucketedTable(spark, f"{out_root}/reports", ["report_id"], buckets)


def _take_later_versions(reports: DataFrame, winners: DataFrame) -> DataFrame:
    new = winners.withColumnsRenamed({f"w__{m}": f"new__{m}" for m in MEASURES})
    joined = reports.join(new, "report_id", "left")
    versions = {f"w__{m}": F.greatest(f"w__{m}", f"new__{m}") for m in MEASURES}
    values = {m: F.when(F.col(f"w__{m}").isNotNull(), F.col(f"w__{m}.new_total")).otherwise(F.col(m)) for m in MEASURES}
    return joined.withColumns(versions).withColumns(values).select(*reports.columns)


def revision_stream_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Each report's measures after every correction merged so far, and how many of them are corrected."""
    revised = sum((F.col(f"w__{m}").isNotNull().cast("int") for m in MEASURES), F.lit(0))
    return _corrected_reports(spark, out_root).read().select("report_id", *MEASURES, revised.alias("revised"))


# Hourly arrivals
def run_hourly_arrivals(reports: DataFrame, out_root: str, checkpoint: str) -> None:
    """Per batch: arrivals per (hour, province, report id); summed on read."""

    def process(batch: DataFrame, batch_id: int) -> None:
        per_report = batch.groupBy(
            F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600).alias("window_start"),
            F.col("kode_prov").alias("province_id"),
            "report_id",
        ).agg(F.count(F.lit(1)).alias("rows"))
        write_batch(per_report, f"{out_root}/arrivals", batch_id)

    run_until_done(reports, process, checkpoint)


def hourly_arrivals_result(spark: SparkSession, out_root: str) -> DataFrame:
    ddl = "window_start TIMESTAMP, province_id STRING, report_id BIGINT, rows BIGINT"
    parts = read_batches(spark, f"{out_root}/arrivals", ddl)
    return parts.groupBy("window_start", "province_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("report_id").alias("reports"),
    )
