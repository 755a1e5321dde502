"""Uploaded tables: recognise what a table holds from its headers and import its rows.

An upload is classified from its column names alone (a schema-level decision made
once per table on the driver); the row work is ordinary Spark filtering, so an
upload of any size is imported by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions import header_segment_code, parse_decimal, strip_ws

EVENTS = "events"
WIDE_ACTUALS = "wide_actuals"
ORDERS = "orders"
LONG_ACTUALS = "long_actuals"
#: Both shapes of actuals go to the same log, and users know them by one name.
ACTUALS = "actuals"
LABELS = {WIDE_ACTUALS: ACTUALS, LONG_ACTUALS: ACTUALS}

# Uploads in the shape a user exports them: the logs' own column names are renamed
# to the headers an upload carries.
UPLOAD_HEADERS = {
    "event_calendar": {"start_day": "start", "end_day": "end"},
    "wide_actuals": {},
    "order_log": {"order_date": "date"},
    "actual_entries": {"entry_date": "date"},
}


def as_upload(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """``df`` with its columns renamed as an uploaded file would name them."""
    return df.withColumnsRenamed(renames) if renames else df


def _headers(df: DataFrame) -> dict[str, str]:
    """Trimmed, lower-cased header -> actual column name."""
    return {c.strip().lower(): c for c in df.columns}


def wide_columns(df: DataFrame, known_segments: set[str]) -> dict[str, str]:
    """Column -> segment code for the columns of ``df`` that name a known segment."""
    known = {s.upper() for s in known_segments}
    return {c: header_segment_code(c) for c in df.columns if header_segment_code(c) in known}


def classify_upload(df: DataFrame, known_segments: set[str]) -> str | None:
    """The kind of an uploaded table, from its headers; the first test that holds wins."""
    h = _headers(df)
    if all(k in h for k in ("start", "end", "name")):
        return EVENTS
    if "date" in h and len(wide_columns(df, known_segments)) >= 2:
        return WIDE_ACTUALS
    if "date" in h and "orders" in h:
        return ORDERS
    if all(k in h for k in ("date", "segment", "contacts")):
        return LONG_ACTUALS
    return None


def _text(c: str):
    return F.col(f"`{c}`").cast("string")


def import_rows(df: DataFrame, kind: str | None, known_segments: set[str]) -> DataFrame:
    """The rows an upload of ``kind`` imports, shaped for its log.

    events: ``start, end, name, impact_pct`` (a blank or NULL impact is 0; unreadable
    impacts are skipped); orders: ``date, orders``; wide and long actuals:
    ``date, segment, contacts``. Dates are the first 10 characters of the text.
    """
    spark = df.sparkSession
    h = _headers(df)

    def day(c: str):
        return F.substring(_text(c), 1, 10)

    if kind == EVENTS:
        imp = _text(h["impact_pct"]) if "impact_pct" in h else F.lit(None).cast("string")
        blank = imp.isNull() | (strip_ws(imp) == "")
        value = F.when(blank, F.lit(0.0)).otherwise(parse_decimal(imp))
        return df.select(
            day(h["start"]).alias("start"), day(h["end"]).alias("end"),
            strip_ws(_text(h["name"])).alias("name"), value.alias("impact_pct"),
        ).filter(F.col("impact_pct").isNotNull())
    if kind == ORDERS:
        return df.select(day(h["date"]).alias("date"), parse_decimal(_text(h["orders"])).alias("orders")).filter(
            F.col("orders").isNotNull()
        )
    if kind == LONG_ACTUALS:
        return df.select(
            day(h["date"]).alias("date"), strip_ws(_text(h["segment"])).alias("segment"),
            parse_decimal(_text(h["contacts"])).alias("contacts"),
        ).filter(F.col("contacts").isNotNull())
    if kind == WIDE_ACTUALS:
        cols = wide_columns(df, known_segments)
        cells = F.explode(
            F.array(*[F.struct(F.lit(code).alias("segment"), _text(c).alias("cell")) for c, code in cols.items()])
        ).alias("c")
        return df.select(day(h["date"]).alias("date"), cells).select(
            "date", F.col("c.segment").alias("segment"), parse_decimal("c.cell").alias("contacts")
        ).filter(F.col("contacts").isNotNull())
    return spark.createDataFrame([], "date string")


def import_upload(uploads: dict[str, DataFrame], known_segments: set[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Classify each named upload and count the rows it imports.

    Returns ``(report, imported)``: the report has one row per upload
    (``upload, kind, rows``); ``imported`` maps each upload name to its importable rows.
    """
    spark = next(iter(uploads.values())).sparkSession
    counts = []
    imported = {}
    for name, df in uploads.items():
        kind = classify_upload(df, known_segments)
        rows = import_rows(df, kind, known_segments)
        imported[name] = rows
        counts.append(
            rows.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("upload"), F.lit(LABELS.get(kind, kind)).cast("string").alias("kind"),
                (F.col("rows") if kind else F.lit(0)).cast("long").alias("rows"),
            )
        )
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report, imported
