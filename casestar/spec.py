"""Names and grains that define the star schema.

The lake's wide case table has five attributes and eleven count measures.
Everything downstream (dimension ids, fact grains, output column names) is
fixed by this module, so there is a single place to change the layout.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eleven case-status measures, in the order the source lists them.
MEASURES: tuple[str, ...] = (
    "suspect_diisolasi",
    "suspect_discarded",
    "closecontact_dikarantina",
    "closecontact_discarded",
    "probable_diisolasi",
    "probable_discarded",
    "confirmation_sembuh",
    "confirmation_meninggal",
    "suspect_meninggal",
    "closecontact_meninggal",
    "probable_meninggal",
)

# Date, province code and name, district code and name.
ATTRIBUTES: tuple[str, ...] = ("tanggal", "kode_prov", "nama_prov", "kode_kab", "nama_kab")

REQUIRED_COLUMNS: tuple[str, ...] = ATTRIBUTES + MEASURES

# Status ids are the 1-based positions of the measure names in byte order.
STATUSES: tuple[str, ...] = tuple(sorted(MEASURES))
STATUS_IDS: dict[str, int] = {name: i + 1 for i, name in enumerate(STATUSES)}

# Status groups: the part of a measure name before its first underscore.
STATUS_GROUPS: tuple[str, ...] = tuple(sorted({m.split("_", 1)[0] for m in MEASURES}))

# Columns of the lake table as the warehouse reads it.
LAKE_COLUMNS: tuple[str, ...] = (
    ("report_id", "unit_id") + ATTRIBUTES + MEASURES + ("received_at", "catatan")
)

# Integer-typed fields of a delivered JSON record; the rest are text.
FEED_INTEGER_FIELDS: tuple[str, ...] = ("report_id", "unit_id") + MEASURES + ("extra",)
FEED_TEXT_FIELDS: tuple[str, ...] = ATTRIBUTES + ("catatan",)
# Output order of the lake table written from the feed.
FEED_COLUMNS: tuple[str, ...] = ("report_id", "unit_id") + ATTRIBUTES + MEASURES + ("extra", "catatan")


@dataclass(frozen=True)
class Grain:
    """One fact grain: a geography level crossed with a period level."""

    geo_level: str  # 'province' or 'district'
    period_level: str  # 'day', 'month' or 'year'

    @property
    def geo_source(self) -> str:
        return "kode_prov" if self.geo_level == "province" else "kode_kab"

    @property
    def geo_column(self) -> str:
        return f"{self.geo_level}_id"

    @property
    def period_column(self) -> str:
        return {"day": "date", "month": "month", "year": "year"}[self.period_level]

    @property
    def period_length(self) -> int | None:
        """Characters of the stored date text that form the period key."""
        return {"day": None, "month": 7, "year": 4}[self.period_level]

    @property
    def table_name(self) -> str:
        suffix = {"day": "daily", "month": "monthly", "year": "yearly"}[self.period_level]
        return f"fact_{self.geo_level}_{suffix}"


GEO_LEVELS = ("province", "district")
PERIOD_LEVELS = ("day", "month", "year")
FACT_GRAINS: tuple[Grain, ...] = tuple(Grain(g, p) for g in GEO_LEVELS for p in PERIOD_LEVELS)
GRAINS_BY_TABLE: dict[str, Grain] = {g.table_name: g for g in FACT_GRAINS}

DIMENSION_TABLES: tuple[str, ...] = ("dim_province", "dim_district", "dim_case")
WAREHOUSE_TABLES: tuple[str, ...] = DIMENSION_TABLES + tuple(g.table_name for g in FACT_GRAINS)
