"""The star schema: cleaning, scope, dimensions, fact and the analysis view.

Plan shape (one snapshot shuffle by unique_key, one partial aggregation by
address, one join by address):

    history -> snapshot (latest row per key) -> scope filter -> clean
      -> dim_date      distinct created/closed days (tiny; broadcastable)
      -> dim_location  one surviving row per address (partial aggregation)
      -> located       scope rows left-joined to dim_location by address
           -> fact / analysis_view  (zip must equal the survivor's zip)
           -> rejected_requests     (everything else, with a reason)

The location join is keyed by address alone: dim_location comes out of its
aggregation already hash-partitioned by address, so only the request side
moves. One address may hold a large share of all requests; adaptive skew
handling splits that partition on the request side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.config import TEXT_PIECES, TEXT_WIDTH, VALID_CATEGORIES, Scope
from requestlens.functions import (
    category_key,
    date_key,
    location_key,
    normalize_category,
    parse_coordinate,
    parse_day,
    split_text,
)
from requestlens.operators.materialize import materialize
from requestlens.operators.relational import earliest_per_key
from requestlens.plans.snapshot import current_requests
from requestlens.schemas import RECORD_SCHEMA

# Raw fields the model reads; the snapshot prunes all others before its shuffle.
MODEL_FIELDS: tuple[str, ...] = (
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "cross_street_1",
    "cross_street_2",
    "resolution_description",
    "location",
    "borough",
)

CLEAN_COLUMNS: tuple[str, ...] = (
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "incident_zip",
    "incident_address",
    "location_type",
    "descriptor",
    "latitude",
    "longitude",
    "cross_street_1",
    "cross_street_2",
    "resolution_description_1",
    "resolution_description_2",
)

DIM_DATE_COLUMNS = ("date_key", "year", "month", "dayofyear")
DIM_LOCATION_COLUMNS = (
    "location_key",
    "incident_address",
    "incident_zip",
    "location_type",
    "latitude",
    "longitude",
    "cross_street_1",
    "cross_street_2",
)
FACT_COLUMNS = (
    "unique_key",
    "created_date_key",
    "closed_date_key",
    "complaint_type",
    "descriptor",
    "location_key",
    "resolution_description_1",
    "resolution_description_2",
)
VIEW_COLUMNS = (
    "unique_key",
    "created_date_key",
    "closed_date_key",
    "complaint_type_key",
    "complaint_type",
    "descriptor",
    "incident_address",
    "latitude",
    "longitude",
    "resolution_description_1",
    "resolution_description_2",
)
REJECTED_COLUMNS = ("unique_key", "reason", "incident_address", "incident_zip")


def ensure_columns(df: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Add a typed NULL column for every schema field that `df` lacks."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def in_scope(scope: Scope = Scope()) -> Column:
    """The extract scope on raw rows: year floor, exact category spelling, area.

    Every comparison is exact (case and spaces matter) and a NULL fails.
    """
    created = parse_day(F.col("created_date"))
    return F.coalesce(
        created.isNotNull()
        & (F.year(created) >= F.lit(scope.min_year))
        & F.col("complaint_type").isin(*scope.categories)
        & (F.col("borough") == F.lit(scope.borough)),
        F.lit(False),
    )


def filter_scope(snapshot: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Snapshot rows inside the extract scope, unchanged."""
    return snapshot.where(in_scope(scope))


def clean_requests(
    raw: DataFrame, width: int = TEXT_WIDTH, pieces: int = TEXT_PIECES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Raw rows to the model's typed shape, row for row (no dedup, no filter).

    Dates come from the first ten characters; coordinates come from the
    nested location (the top-level ones are ignored); `Animal-Abuse` becomes
    `Animal Abuse`; the resolution text is cut into `pieces` pieces of
    `width` characters. Columns named in `keep` are carried along at the
    end. One projection, no shuffle.
    """
    raw = ensure_columns(raw)
    return raw.select(
        "unique_key",
        parse_day(F.col("created_date")).alias("created_date"),
        parse_day(F.col("closed_date")).alias("closed_date"),
        normalize_category(F.col("complaint_type")).alias("complaint_type"),
        "incident_zip",
        "incident_address",
        "location_type",
        "descriptor",
        parse_coordinate(F.col("location.latitude")).alias("latitude"),
        parse_coordinate(F.col("location.longitude")).alias("longitude"),
        "cross_street_1",
        "cross_street_2",
        *split_text(F.col("resolution_description"), width, pieces, "resolution_description"),
        *keep,
    )


def scope_rows(history: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Cleaned rows of the snapshot that pass the scope filter."""
    snap = current_requests(history, MODEL_FIELDS)
    return clean_requests(filter_scope(snap, scope))


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per distinct non-null created or closed day.

    Days come from one scan (explode of both dates) and one distinct, which
    aggregates partially on the map side. The result has at most one row per
    calendar day, so it is safe to broadcast.
    """
    days = (
        clean.select(F.explode(F.array("created_date", "closed_date")).alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return days.select(
        date_key("date").alias("date_key"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofyear("date").alias("dayofyear"),
    )


def dim_location(clean: DataFrame) -> DataFrame:
    """One keyed row per non-null incident address.

    All attributes come from one surviving row: rows with a ZIP first, then
    the smallest unique_key as text (then the attributes, so the choice is
    repeatable even with repeated keys).
    """
    attrs = ["incident_zip", "location_type", "latitude", "longitude", "cross_street_1", "cross_street_2"]
    rows = clean.where(F.col("incident_address").isNotNull()).select(
        "incident_address", "unique_key", *attrs
    )
    survivor = earliest_per_key(
        rows,
        ["incident_address"],
        [F.col("incident_zip").isNull(), F.col("unique_key"), *[F.col(a) for a in attrs]],
    )
    return survivor.select(
        location_key("incident_address", "incident_zip").alias("location_key"),
        "incident_address",
        *attrs,
    )


def dim_complaint_type(spark: SparkSession) -> DataFrame:
    """The category dimension; the key is the 1-based position in the valid list."""
    rows = [(i, name) for i, name in enumerate(VALID_CATEGORIES, start=1)]
    return spark.createDataFrame(rows, "complaint_type_key int, complaint_type_name string")


def located(clean: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Scope rows with the surviving location row of their address (or NULLs)."""
    survivor = dim_loc.select(
        "incident_address",
        "location_key",
        F.col("incident_zip").alias("_loc_zip"),
        F.col("latitude").alias("_loc_latitude"),
        F.col("longitude").alias("_loc_longitude"),
    )
    return clean.join(survivor, "incident_address", "left")


def _created_key(df: DataFrame) -> Column:
    """The stored created-date key when the rows carry one, else computed."""
    return F.col("created_date_key") if "created_date_key" in df.columns else date_key("created_date")


def _enters_fact() -> Column:
    return (
        F.col("created_date").isNotNull()
        & F.col("incident_zip").isNotNull()
        & (F.col("incident_zip") == F.col("_loc_zip"))
    )


def fact_service_request(located_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scope rows with a created date and a matching location; keys replace values.

    Columns named in `keep` are carried along at the end.
    """
    return located_rows.where(_enters_fact()).select(
        "unique_key",
        _created_key(located_rows).alias("created_date_key"),
        date_key("closed_date").alias("closed_date_key"),
        "complaint_type",
        "descriptor",
        "location_key",
        "resolution_description_1",
        "resolution_description_2",
        *keep,
    )


def analysis_view(located_rows: DataFrame) -> DataFrame:
    """The fact with category key, address and the location's coordinates.

    Built from the same join as the fact, so the fact is not joined to
    dim_location a second time; every request at one address gets that
    address's coordinates.
    """
    return located_rows.where(_enters_fact()).select(
        "unique_key",
        _created_key(located_rows).alias("created_date_key"),
        date_key("closed_date").alias("closed_date_key"),
        category_key("complaint_type").alias("complaint_type_key"),
        "complaint_type",
        "descriptor",
        "incident_address",
        F.col("_loc_latitude").alias("latitude"),
        F.col("_loc_longitude").alias("longitude"),
        "resolution_description_1",
        "resolution_description_2",
    )


def rejected_requests(located_rows: DataFrame) -> DataFrame:
    """Scope rows that the fact drops, each with the first reason that holds."""
    reason = (
        F.when(F.col("created_date").isNull(), F.lit("no_created_date"))
        .when(F.col("incident_address").isNull(), F.lit("no_address"))
        .when(F.col("incident_zip").isNull(), F.lit("no_zip"))
        .otherwise(F.lit("zip_mismatch"))
    )
    return located_rows.where(~_enters_fact() | _enters_fact().isNull()).select(
        "unique_key", reason.alias("reason"), "incident_address", "incident_zip"
    )


@dataclass(frozen=True)
class StarSchema:
    """The modelled snapshot as lazy DataFrames."""

    clean: DataFrame
    dim_date: DataFrame
    dim_location: DataFrame
    dim_complaint_type: DataFrame
    fact: DataFrame
    view: DataFrame
    rejected: DataFrame


def build_star(history: DataFrame, scope: Scope = Scope(), materialize_clean: bool = True) -> StarSchema:
    """Clean the snapshot once and derive every table of the star from it.

    The cleaned scope rows feed the date dimension, the location dimension,
    the location join and often the analyses' own sub-queries. Each
    consumer would otherwise prune the snapshot differently and repeat the
    full-history shuffle, so by default they are materialized once (and
    so is the location dimension, an aggregation over all of them that
    both the fact and the analyses' hotspot branches join to). They
    carry `created_date_key` as a stored column and each file is sorted by
    it, so a period filter on the fact or the view reaches the Parquet scan
    as a plain column predicate and row-group statistics skip other days.
    """
    return star_of(scope_rows(history, scope), materialize_clean)


def star_of(clean: DataFrame, materialize_clean: bool = True) -> StarSchema:
    """Every table of the star, from cleaned scope rows."""
    clean = clean.withColumn("created_date_key", date_key("created_date"))
    if materialize_clean:
        clean = materialize(clean.sortWithinPartitions("created_date_key"), "clean_scope_rows")
    dates = dim_date(clean)
    locations = dim_location(clean)
    if materialize_clean:
        locations = materialize(locations, "dim_location")
    rows = located(clean, locations)
    return StarSchema(
        clean=clean,
        dim_date=dates,
        dim_location=locations,
        dim_complaint_type=dim_complaint_type(clean.sparkSession),
        fact=fact_service_request(rows),
        view=analysis_view(rows),
        rejected=rejected_requests(rows),
    )
