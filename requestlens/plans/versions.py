"""Every version of every request, and what each extract changed in the fact.

A request's version is valid from the extract that landed it until a later one
lands it with other content. Whether a request is in the fact also depends on its
neighbours: its ZIP must be that of the request that survives for its address. So
the change feed joins two time lines: that of the request's own versions and, per
address, that of the surviving ZIP. Nothing is rebuilt per extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.config import Scope
from requestlens.functions import date_key, location_key
from requestlens.operators.materialize import materialize
from requestlens.plans.model import FACT_COLUMNS, MODEL_FIELDS, clean_requests, filter_scope
from requestlens.schemas import RAW_FIELDS

# Stands for "still valid" where ends are compared.
OPEN = (1 << 63) - 1


def request_versions(history: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """One row per version: the fields, valid_from and valid_to (NULL for the newest), as extract ids.

    A version starts where a request first lands or any field differs from
    its row before; NULL equals only NULL. Repeated rows and unchanged
    deliveries start none, and absence from an extract ends none. A request has
    at most one row per run and copy, so ranking within the key is bounded.
    """
    content = F.struct(*fields)
    in_order = Window.partitionBy("unique_key").orderBy("extract_id")
    rows = history.select(*fields, "extract_id")
    rows = rows.withColumn("_before", F.lag(content).over(in_order)).withColumn("_first", F.row_number().over(in_order) == 1)
    starts = rows.where(F.col("_first") | ~content.eqNullSafe(F.col("_before")))
    return starts.select(*fields, F.col("extract_id").alias("valid_from"), F.lead("extract_id").over(in_order).alias("valid_to"))


def _stays(rows: DataFrame) -> DataFrame:
    """Over which extracts a request stayed at one address and ZIP: versions that follow each other become one row."""
    place = F.struct("incident_address", "incident_zip")
    in_order = Window.partitionBy("unique_key").orderBy("valid_from")
    moved = (F.lag("end").over(in_order) == F.col("valid_from")) & (F.lag(place).over(in_order) == place)
    rows = rows.withColumn("_new", (~F.coalesce(moved, F.lit(False))).cast("int")).withColumn("_stay", F.sum("_new").over(in_order))
    return rows.groupBy("unique_key", "_stay", "incident_address", "incident_zip").agg(F.min("valid_from").alias("start"), F.max("end").alias("end"))


def surviving_zips(rows: DataFrame, extracts: Sequence[int]) -> DataFrame:
    """Per address, its surviving ZIP over time: (incident_address, zips), an array of (zip, start, end).

    The request with the smallest key survives. Requests are reduced to one
    per address and span of extracts before anything else, so an address has
    at most as many rows as there are runs, however many requests it has.
    """
    stays = _stays(rows)
    survivor = F.struct("unique_key", "incident_zip")
    spans = stays.groupBy("incident_address", "start", "end").agg(F.min(survivor).alias("who"))
    lasting = spans.where(F.col("end") == OPEN).select("incident_address", F.col("start").alias("at"), F.col("who").alias("lasting"))
    ids = F.array(*[F.lit(e).cast("long") for e in extracts])
    # One point past the end, where the span no longer counts.
    covered = F.explode(F.filter(ids, lambda e: (e >= F.col("start")) & (e <= F.col("end")))).alias("at")
    ended = spans.where(F.col("end") != OPEN).select("incident_address", covered, "end", "who")
    passing = ended.select("incident_address", "at", F.when(F.col("at") < F.col("end"), F.col("who")).alias("passing"))
    points = lasting.unionByName(passing, allowMissingColumns=True).groupBy("incident_address", "at").agg(
        F.min("lasting").alias("lasting"), F.min("passing").alias("passing")
    )
    so_far = Window.partitionBy("incident_address").orderBy("at")
    points = points.withColumn("zip", F.least(F.min("lasting").over(so_far), "passing")["incident_zip"])
    # Only where the ZIP changes: else each request of a busy address would meet the same ZIP once per extract.
    points = points.withColumn("_before", F.lag("zip").over(so_far)).where(~F.col("zip").eqNullSafe(F.col("_before")))
    points = points.withColumn("until", F.coalesce(F.lead("at").over(so_far), F.lit(OPEN))).where("zip IS NOT NULL")
    return points.groupBy("incident_address").agg(
        F.collect_list(F.struct("zip", F.col("at").alias("start"), F.col("until").alias("end"))).alias("zips")
    )


def fact_change_feed(history: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Inserts, updates and deletes that turn each extract's fact into the next one's.

    One row per extract_id and unique_key that differ, with the fact's new
    values (NULL for a delete).
    """
    extracts = sorted(r[0] for r in history.select("extract_id").distinct().collect())  # one per run
    versions = filter_scope(request_versions(history, MODEL_FIELDS), scope).where("incident_address IS NOT NULL AND incident_zip IS NOT NULL")
    rows = clean_requests(versions, keep=("valid_from", "valid_to")).select(
        "unique_key",
        "incident_address",
        "incident_zip",
        date_key("created_date").alias("created_date_key"),
        date_key("closed_date").alias("closed_date_key"),
        "complaint_type",
        "descriptor",
        location_key("incident_address", "incident_zip").alias("location_key"),
        "resolution_description_1",
        "resolution_description_2",
        "valid_from",
        F.coalesce("valid_to", F.lit(OPEN)).alias("end"),
    )
    rows = materialize(rows, "scope_versions")
    zips = materialize(surviving_zips(rows, extracts), "surviving_zips")

    values = [c for c in FACT_COLUMNS if c != "unique_key"]
    shared = F.filter("zips", lambda z: (z["zip"] == F.col("incident_zip")) & (z["start"] < F.col("end")) & (z["end"] > F.col("valid_from")))
    present = rows.join(zips, "incident_address").select("unique_key", F.struct(*values).alias("now"), "valid_from", "end", F.explode(shared).alias("z"))
    present = present.select("unique_key", "now", F.greatest("valid_from", "z.start").alias("start"), F.least("end", "z.end").alias("end"))

    in_order = Window.partitionBy("unique_key").orderBy("start")
    present = present.withColumns(
        {
            "before": F.when(F.lag("end").over(in_order) == F.col("start"), F.lag("now").over(in_order)),
            "next": F.lead("start").over(in_order),
        }
    )
    gone = F.when((F.col("end") != OPEN) & ~F.col("end").eqNullSafe(F.col("next")), F.col("end"))
    nothing = F.lit(None).cast(present.schema["now"].dataType)
    came = F.when(F.col("before").isNull(), "insert").when(~F.col("now").eqNullSafe(F.col("before")), "update")
    events = F.array(
        F.struct(F.col("start").alias("extract_id"), came.alias("change"), F.col("now").alias("row")),
        F.struct(gone.alias("extract_id"), F.lit("delete").alias("change"), nothing.alias("row")),
    )
    changes = present.select("unique_key", F.explode(events).alias("e")).where("e.extract_id IS NOT NULL AND e.change IS NOT NULL")
    return changes.select("e.extract_id", "e.change", "unique_key", *[F.col(f"e.row.{c}").alias(c) for c in values])
