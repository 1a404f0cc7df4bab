"""Validation rules for lake reports and the quarantine of failing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.spec import MEASURES

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def strict_iso_date_ok(col: str = "tanggal"):
    """True when the text is exactly YYYY-MM-DD naming a real calendar day."""
    c = F.col(col)
    return (
        c.rlike(ISO_DATE)
        & ~c.startswith("0000")
        & c.try_cast("date").isNotNull()
    )


def case_report_quarantine(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Every report breaking at least one rule, with the rule names ascending.

    Rules are evaluated row by row against the broadcast master list (a narrow
    join); de-duplication of copies then runs on the failing rows only.
    """
    listed = (
        regions.select(
            F.col("kode_kab").alias("_code"),
            F.col("kode_prov").alias("_prov"),
            F.col("prev_kode_prov").alias("_prev_prov"),
        )
    )
    cols = ["report_id", "tanggal", "kode_prov", "kode_kab", *MEASURES]
    joined = cases.select(*cols).join(listed, F.col("kode_kab") == F.col("_code"), "left")
    listed_code = F.col("_code").isNotNull()
    prov = F.col("kode_prov")
    province_ok = prov.eqNullSafe(F.col("_prov")) | prov.eqNullSafe(F.col("_prev_prov"))
    checks = [
        ("bad_date", ~F.coalesce(strict_iso_date_ok("tanggal"), F.lit(False))),
        ("negative_count", F.greatest(*[F.coalesce(F.col(m) < 0, F.lit(False)) for m in MEASURES])),
        ("no_counts", F.coalesce(*[F.col(m) for m in MEASURES]).isNull()),
        ("null_district", F.col("kode_kab").isNull()),
        ("null_province", prov.isNull()),
        ("province_mismatch", listed_code & prov.isNotNull() & ~province_ok),
        ("unknown_district", F.col("kode_kab").isNotNull() & ~listed_code),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    failing = joined.select("report_id", reasons.alias("reasons")).where(F.size("reasons") > 0)
    return failing.dropDuplicates(["report_id"])
