"""Operational reports on the snapshot, the model and the landed history.

Distributions that are usually sorted (medians, running totals) are
computed from histograms and aggregates whose size is bounded by the value
range or the calendar, never by collecting a whole group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.config import (
    ACTION_PHRASE,
    CATEGORY_SYNONYMS,
    EXTRACT_CATEGORIES,
    TEXT_PIECES,
    TEXT_WIDTH,
    Scope,
    Topic,
)
from requestlens.functions import (
    contains_action,
    key_to_date,
    loose_text,
    parse_coordinate,
    parse_day,
    percentage,
    week_start,
)
from requestlens.operators.relational import top_k_with_ties
from requestlens.plans.analyses import join_calendar, topic_rows
from requestlens.plans.model import clean_requests


def closed_before_created(snapshot: DataFrame) -> DataFrame:
    """Requests whose cleaned closing date precedes their creation date."""
    clean = clean_requests(snapshot)
    return clean.where(F.col("closed_date") < F.col("created_date")).select(
        "unique_key",
        "created_date",
        "closed_date",
        F.datediff("created_date", "closed_date").alias("days_early"),
    )


def malformed_values_report(history: DataFrame) -> DataFrame:
    """Per extract, raw values that cleaning turns into NULL or that block the fact."""

    def bad_number(c):
        return c.isNotNull() & parse_coordinate(c).isNull()

    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    created, closed = F.col("created_date"), F.col("closed_date")
    return history.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(created.isNotNull() & parse_day(created).isNull()).alias("bad_created"),
        F.count_if(created.isNull()).alias("null_created"),
        F.count_if(closed.isNotNull() & parse_day(closed).isNull()).alias("bad_closed"),
        F.count_if(F.col("location").isNotNull() & (bad_number(lat) | bad_number(lon))).alias(
            "bad_coordinates"
        ),
        F.count_if(F.col("location").isNull()).alias("null_location"),
        F.count_if(F.col("incident_address").isNull()).alias("null_address"),
        F.count_if(F.col("incident_zip").isNull()).alias("null_zip"),
    )


def address_zip_conflicts(scope_snapshot: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Addresses reported with two or more ZIP codes, each pair with its request count.

    Pairs are aggregated first (partially, on the map side), so an address
    with a huge share of the rows becomes a handful of pair rows before the
    per-address window.
    """
    pairs = (
        scope_snapshot.where(F.col("incident_address").isNotNull() & F.col("incident_zip").isNotNull())
        .groupBy("incident_address", "incident_zip")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    per_address = Window.partitionBy("incident_address")
    conflicted = pairs.withColumn("_zips", F.count(F.lit(1)).over(per_address)).where(
        F.col("_zips") >= 2
    )
    survivors = dim_loc.select("incident_address", F.col("incident_zip").alias("_survivor_zip"))
    return conflicted.join(survivors, "incident_address", "left").select(
        "incident_address",
        "incident_zip",
        "requests",
        F.coalesce(F.col("incident_zip") == F.col("_survivor_zip"), F.lit(False)).alias("is_surviving"),
    )


def shared_coordinates(dim_loc: DataFrame) -> DataFrame:
    """Coordinate pairs held by two or more location rows."""
    return (
        dim_loc.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("addresses"), F.min("incident_address").alias("first_address"))
        .where(F.col("addresses") >= 2)
    )


def scope_exclusions(snapshot: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Snapshot requests per first failed scope condition (or `in_scope`)."""
    created = parse_day(F.col("created_date"))
    reason = (
        F.when(created.isNull(), F.lit("no_created_date"))
        .when(F.year(created) < F.lit(scope.min_year), F.lit("before_min_year"))
        .when(
            ~F.coalesce(F.col("complaint_type").isin(*scope.categories), F.lit(False)),
            F.lit("other_category"),
        )
        .when(~F.coalesce(F.col("borough") == F.lit(scope.borough), F.lit(False)), F.lit("other_borough"))
        .otherwise(F.lit("in_scope"))
    )
    return snapshot.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("requests"))


def long_text_loss(
    snapshot: DataFrame, width: int = TEXT_WIDTH, pieces: int = TEXT_PIECES, phrase: str = ACTION_PHRASE
) -> DataFrame:
    """How much resolution text the fixed pieces lose, and the action phrases they miss."""
    kept = width * pieces
    text = F.col("resolution_description")
    n = F.length(text)
    cls = (
        F.when(text.isNull(), F.lit("null"))
        .when(n <= width, F.lit(f"0-{width}"))
        .when(n <= kept, F.lit(f"{width + 1}-{kept}"))
        .otherwise(F.lit(f"{kept + 1}+"))
    )
    first = F.substring(text, 1, width)
    missed = contains_action(text, phrase) & ~contains_action(first, phrase)
    return snapshot.groupBy(cls.alias("length_class")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.greatest(n - F.lit(kept), F.lit(0))).cast("bigint").alias("chars_lost"),
        F.count_if(missed).alias("missed_actions"),
    ).select(
        "length_class",
        "requests",
        F.coalesce(F.col("chars_lost"), F.lit(0).cast("bigint")).alias("chars_lost"),
        "missed_actions",
    )


def open_request_aging(clean_scope: DataFrame, as_of=None) -> DataFrame:
    """Open requests per category and age bucket at `as_of` (default: the last created day)."""
    if as_of is None:
        day = clean_scope.agg(F.max("created_date")).scalar()
    else:
        day = F.lit(as_of).cast("date")
    open_rows = clean_scope.where(
        (F.col("created_date") <= day) & (F.col("closed_date").isNull() | (F.col("closed_date") > day))
    )
    age = F.datediff(day, F.col("created_date"))
    bucket = (
        F.when(age <= 6, F.lit("0-6"))
        .when(age <= 29, F.lit("7-29"))
        .when(age <= 89, F.lit("30-89"))
        .otherwise(F.lit("90+"))
    )
    return open_rows.groupBy("complaint_type", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_requests"), F.min("created_date").alias("oldest_created")
    )


def category_spellings(snapshot: DataFrame) -> DataFrame:
    """Every raw category spelling, whether the exact scope keeps it, and its loose match."""
    targets = {s: CATEGORY_SYNONYMS.get(s, s) for s in EXTRACT_CATEGORIES}
    counts = snapshot.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("requests"))
    loose = loose_text(F.col("complaint_type"))
    match = F.lit(None).cast("string")
    for spelling, valid in targets.items():
        match = F.when(loose == F.lit(" ".join(spelling.split()).lower()), F.lit(valid)).otherwise(match)
    return counts.select(
        "complaint_type",
        "requests",
        F.coalesce(F.col("complaint_type").isin(*EXTRACT_CATEGORIES), F.lit(False)).alias("in_scope"),
        match.alias("loose_match"),
    )


def category_month_counts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact requests per category, year and month."""
    return (
        join_calendar(fact, dim_date)
        .groupBy("complaint_type", "year", "month")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _days_to_close(fact: DataFrame) -> DataFrame:
    return fact.withColumn(
        "days",
        F.datediff(key_to_date("closed_date_key"), key_to_date("created_date_key")),
    )


def resolution_time_stats(fact: DataFrame) -> DataFrame:
    """Per category: closed and open requests, nearest-rank median and p90 of days to close.

    One pass over the fact: a histogram of (category, days), with open
    requests as NULL days, then running counts per category over that small
    table. No category's rows are sorted or gathered.
    """
    hist = _days_to_close(fact).groupBy("complaint_type", "days").agg(F.count(F.lit(1)).alias("_n"))
    closed_n = F.when(F.col("days").isNotNull(), F.col("_n")).otherwise(0)
    per_type = Window.partitionBy("complaint_type")
    upto = per_type.orderBy(F.col("days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumn("_closed", F.sum(closed_n).over(per_type)).withColumn(
        "_cum", F.sum(closed_n).over(upto)
    )

    def nearest_rank(num: int, den: int):
        hit = F.col("days").isNotNull() & (F.col("_cum") * den >= F.col("_closed") * num)
        return F.min(F.when(hit, F.col("days"))).cast("int")

    return ranked.groupBy("complaint_type").agg(
        F.max("_closed").cast("bigint").alias("closed_requests"),
        F.sum(F.when(F.col("days").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("open_requests"),
        nearest_rank(1, 2).alias("median_days"),
        nearest_rank(9, 10).alias("p90_days"),
    )


def open_backlog_daily(fact: DataFrame) -> DataFrame:
    """Requests still open at the end of every day, first to last created day.

    Each request opens on its created day and closes on the later of its
    closed and created days. One pass over the fact gives per-day opened and
    closed counts (one row per calendar day with events); the backlog is
    their running difference, and each event day is expanded to the days up
    to the next event day. Every window runs over that per-day table, so it
    is bounded by the calendar, not by the data.
    """
    created = key_to_date("created_date_key")
    closed = F.when(F.col("closed_date_key").isNotNull(), F.greatest(key_to_date("closed_date_key"), created))
    events = fact.select(
        F.explode(
            F.array(
                F.struct(created.alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(closed.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
            )
        ).alias("e")
    ).select("e.*")
    daily = (
        events.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    everything = Window.partitionBy()
    ordered = Window.orderBy("day")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        daily.withColumn("_last", F.max(F.when(F.col("opened") > 0, F.col("day"))).over(everything))
        .withColumn("_open", F.sum(F.col("opened") - F.col("closed")).over(running))
        .withColumn("_next", F.lead("day").over(ordered))
        .where(F.col("day") <= F.col("_last"))
    )
    until = F.least(F.coalesce(F.date_sub("_next", 1), F.col("_last")), F.col("_last"))
    return spans.select(
        F.explode(F.sequence("day", until)).alias("day"), F.col("_open").cast("bigint").alias("open_requests")
    )


def channel_mix_by_year(scope_snapshot: DataFrame) -> DataFrame:
    """Requests per year and intake channel, with the channel's share of the year."""
    year = F.year(parse_day(F.col("created_date")))
    counts = scope_snapshot.groupBy(year.alias("year"), "open_data_channel_type").agg(
        F.count(F.lit(1)).alias("requests")
    )
    per_year = Window.partitionBy("year")
    return counts.withColumn(
        "share", F.col("requests").cast("double") / F.sum("requests").over(per_year)
    )


def borough_category_rollup(snapshot: DataFrame) -> DataFrame:
    """Requests by borough and raw category, with borough subtotals and a grand total."""
    level = (
        F.when(F.grouping_id("borough", "complaint_type") == 0, F.lit("detail"))
        .when(F.grouping_id("borough", "complaint_type") == 1, F.lit("borough"))
        .otherwise(F.lit("total"))
    )
    return snapshot.rollup("borough", "complaint_type").agg(
        level.alias("level"), F.count(F.lit(1)).alias("requests")
    ).select("level", "borough", "complaint_type", "requests")


def descriptor_share(fact: DataFrame) -> DataFrame:
    """Each descriptor's count within its category and its percentage of the category."""
    counts = fact.groupBy("complaint_type", "descriptor").agg(F.count(F.lit(1)).alias("requests"))
    per_type = Window.partitionBy("complaint_type")
    return counts.withColumn(
        "share_pct", percentage(F.col("requests"), F.sum("requests").over(per_type))
    )


def action_rate_by_year(view: DataFrame, dim_date: DataFrame, phrase: str = ACTION_PHRASE) -> DataFrame:
    """Per category and year, at all sites: requests, actions and the action rate."""
    return (
        join_calendar(view, dim_date)
        .groupBy("complaint_type", "year")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(contains_action("resolution_description_1", phrase)).alias("actions"),
        )
        .withColumn("action_rate", percentage("actions", "requests"))
    )


def burst_weeks(
    view: DataFrame,
    topic: Topic = Topic(),
    min_requests: int = 5,
    factor: float = 3.0,
    history_weeks: int = 52,
) -> DataFrame:
    """Weeks in which a pair's topic requests reach `factor` times its trailing mean.

    The baseline is the mean weekly count over the `history_weeks` weeks just
    before, weeks without requests counting 0: a range window over the
    pair's weekly counts (one row per week with requests).
    """
    weekly = (
        topic_rows(view, topic)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumn("week_start", week_start(key_to_date("created_date_key")))
        .groupBy("latitude", "longitude", "week_start")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    day = F.unix_date("week_start")
    w = (
        Window.partitionBy("latitude", "longitude")
        .orderBy(day)
        .rangeBetween(-7 * history_weeks, -7)
    )
    with_base = weekly.withColumn(
        "baseline",
        F.coalesce(F.sum("requests").over(w), F.lit(0)).cast("double") / F.lit(float(history_weeks)),
    )
    return with_base.where(
        (F.col("requests") >= F.lit(min_requests))
        & (F.col("requests") >= F.lit(factor) * F.col("baseline"))
    ).select("latitude", "longitude", "week_start", "requests", "baseline")


def busiest_addresses(view: DataFrame, k: int = 20) -> DataFrame:
    """Addresses with the most fact requests of any category, ties kept."""
    counts = view.groupBy("incident_address").agg(F.count(F.lit(1)).alias("requests"))
    return top_k_with_ties(counts, "requests", k, "address_rank")
