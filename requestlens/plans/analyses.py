"""The hotspot, seasonal and resolution analyses on the analysis view.

`view` is `analysis_view` (or any DataFrame with its columns); `dim_date` is
the date dimension. The topic is a category key plus an exact descriptor.
Filters on the created-date key sit directly on the view, so Catalyst pushes
them below the location join, to the cleaned scope rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.config import (
    ACTION_PHRASE,
    HOTSPOT_MIN_COUNT,
    HOTSPOT_PERIOD,
    RESOLUTION_PERIOD,
    SEASON_BEFORE_YEAR,
    SEASON_MONTH,
    Period,
    SeasonWindow,
    Topic,
)
from requestlens.functions import category_label, category_name, contains_action, key_month_day, key_year, percentage
from requestlens.operators.relational import top_k_with_ties

SITE = ["latitude", "longitude"]


def topic_rows(view: DataFrame, topic: Topic = Topic()) -> DataFrame:
    """View rows of the topic: category key and exact descriptor."""
    return view.where(
        (F.col("complaint_type_key") == F.lit(topic.category_key))
        & (F.col("descriptor") == F.lit(topic.descriptor))
    )


def in_period(period: Period):
    return F.col("created_date_key").between(period.start_key, period.end_key)


def join_calendar(rows: DataFrame, dim_date: DataFrame, how: str = "inner") -> DataFrame:
    """Add year and month of the created day from the date dimension.

    The dimension has at most one row per calendar day, so it is broadcast.
    """
    cal = dim_date.select(
        F.col("date_key").alias("created_date_key"), F.col("year"), F.col("month")
    )
    return rows.join(F.broadcast(cal), "created_date_key", how)


def _sites(rows: DataFrame, count_name: str) -> DataFrame:
    """Group by exact coordinates (NULLs form one group); label with the smallest address."""
    return rows.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias(count_name), F.min("incident_address").alias("incident_address")
    )


def hotspots(
    view: DataFrame,
    topic: Topic = Topic(),
    period: Period = HOTSPOT_PERIOD,
    min_count: int = HOTSPOT_MIN_COUNT,
) -> DataFrame:
    """Coordinate pairs with at least `min_count` topic requests in the period."""
    rows = topic_rows(view, topic).where(in_period(period))
    return _sites(rows, "count_of_the_location").where(
        F.col("count_of_the_location") >= F.lit(min_count)
    ).select("latitude", "longitude", "count_of_the_location", "incident_address")


def seasonal_sites(
    view: DataFrame,
    dim_date: DataFrame,
    topic: Topic = Topic(),
    month: int = SEASON_MONTH,
    before_year: int | None = SEASON_BEFORE_YEAR,
) -> DataFrame:
    """Hotspot columns for one month pooled over earlier years, with no threshold."""
    rows = join_calendar(topic_rows(view, topic), dim_date).where(F.col("month") == F.lit(month))
    if before_year is not None:
        rows = rows.where(F.col("year") < F.lit(before_year))
    return _sites(rows, "count_of_the_location").select(
        "latitude", "longitude", "count_of_the_location", "incident_address"
    )


def hotspot_requests_rows(
    view: DataFrame,
    topic: Topic = Topic(),
    period: Period = HOTSPOT_PERIOD,
    min_count: int = HOTSPOT_MIN_COUNT,
) -> DataFrame:
    """View rows of any category in the period at the address of a hotspot.

    A semi join: each request counts once even when two hotspots name the
    same address. Only the representative (smallest) address of a hotspot
    matches. The hotspot side is at most one row per ten topic requests of
    one period; adaptive execution broadcasts it when it is small.
    """
    spots = hotspots(view, topic, period, min_count).select("incident_address")
    return view.where(in_period(period)).join(spots, "incident_address", "left_semi")


def _breakdown_groups(rows: DataFrame) -> DataFrame:
    return rows.withColumn("complaint_type_name", category_name(F.col("complaint_type_key")))


def hotspot_breakdown(
    view: DataFrame,
    topic: Topic = Topic(),
    period: Period = HOTSPOT_PERIOD,
    min_count: int = HOTSPOT_MIN_COUNT,
) -> DataFrame:
    """Requests at hotspot addresses per category name and descriptor, most frequent first."""
    rows = _breakdown_groups(hotspot_requests_rows(view, topic, period, min_count))
    return (
        rows.groupBy("complaint_type_name", "descriptor")
        .agg(F.count(F.lit(1)).alias("count_of_descriptor"))
        .select(
            "complaint_type_name",
            "descriptor",
            "count_of_descriptor",
            category_label("complaint_type_name", "descriptor").alias("complaint_type"),
        )
        .orderBy(F.col("count_of_descriptor").desc(), "complaint_type_name", "descriptor")
    )


def action_rate(
    view: DataFrame,
    topic: Topic = Topic(),
    period: Period = HOTSPOT_PERIOD,
    min_count: int = HOTSPOT_MIN_COUNT,
    phrase: str = ACTION_PHRASE,
    text_column: str = "resolution_description_1",
) -> DataFrame:
    """The breakdown plus the requests that led to action and their share.

    A request led to action when the matched text piece contains the phrase
    (case-sensitive). Requests without text stay in the denominator.
    """
    rows = _breakdown_groups(hotspot_requests_rows(view, topic, period, min_count))
    return (
        rows.groupBy("complaint_type_name", "descriptor")
        .agg(
            F.count(F.lit(1)).alias("count_of_descriptor"),
            F.count_if(contains_action(text_column, phrase)).alias("sum_of_actions"),
        )
        .select(
            "complaint_type_name",
            "descriptor",
            "count_of_descriptor",
            category_label("complaint_type_name", "descriptor").alias("complaint_type"),
            "sum_of_actions",
            percentage("sum_of_actions", "count_of_descriptor").alias("action_rate"),
        )
        .orderBy(F.col("count_of_descriptor").desc(), "complaint_type_name", "descriptor")
    )


def seasonal_trend(
    view: DataFrame, dim_date: DataFrame, topic: Topic = Topic(), month: int = SEASON_MONTH
) -> DataFrame:
    """Topic requests in one month, per year, ascending; years with none are absent."""
    rows = join_calendar(topic_rows(view, topic), dim_date).where(F.col("month") == F.lit(month))
    return (
        rows.groupBy("year")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .orderBy("year")
    )


def seasonal_trend_change(trend: DataFrame) -> DataFrame:
    """Each year's count with the previous calendar year's count and the change.

    The trend holds one row per year, so a single ordered window is bounded by
    the number of years.
    """
    prev = trend.select(
        (F.col("year") + 1).alias("year"), F.col("request_count").alias("previous_count")
    )
    return (
        trend.join(F.broadcast(prev), "year", "left")
        .select(
            "year",
            "request_count",
            "previous_count",
            (F.col("request_count") - F.col("previous_count")).alias("change"),
        )
        .orderBy("year")
    )


def resolution_mix(
    view: DataFrame, topic: Topic = Topic(), period: Period = RESOLUTION_PERIOD
) -> DataFrame:
    """Topic requests in the period per first piece of resolution text, at any site."""
    return (
        topic_rows(view, topic)
        .where(in_period(period))
        .groupBy("resolution_description_1")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def top_sites(spots: DataFrame, k: int = 2) -> DataFrame:
    """The busiest hotspots: rank by count descending, ties kept."""
    return top_k_with_ties(spots, "count_of_the_location", k, "site_rank")


def hotspot_totals(breakdown: DataFrame) -> DataFrame:
    """Requests per category label, plus one marked grand-total row, which is 0 without hotspots."""
    count = F.sum("count_of_descriptor").cast("bigint")
    labels = breakdown.groupBy("complaint_type").agg(count.alias("count_of_descriptor"))
    total = labels.agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("count_of_descriptor"))
    return labels.withColumn("is_total", F.lit(False)).unionByName(
        total.select(F.lit(None).cast("string").alias("complaint_type"), "count_of_descriptor", F.lit(True).alias("is_total"))
    )


def unactioned_types(rates: DataFrame) -> DataFrame:
    """Category and descriptor groups at hotspots in which no request led to action."""
    return rates.where(F.col("sum_of_actions") == 0).orderBy(
        F.col("count_of_descriptor").desc(), "complaint_type_name", "descriptor"
    )


def hotspot_requests(
    view: DataFrame,
    topic: Topic = Topic(),
    period: Period = HOTSPOT_PERIOD,
    min_count: int = HOTSPOT_MIN_COUNT,
    phrase: str = ACTION_PHRASE,
) -> DataFrame:
    """The individual requests behind the breakdown, flagged when they led to action."""
    return hotspot_requests_rows(view, topic, period, min_count).select(
        "unique_key",
        "created_date_key",
        "complaint_type",
        "descriptor",
        "incident_address",
        "resolution_description_1",
        contains_action("resolution_description_1", phrase).alias("actioned"),
    )


def season_site_history(
    view: DataFrame,
    topic: Topic = Topic(),
    window: SeasonWindow = SeasonWindow(),
    min_count: int = HOTSPOT_MIN_COUNT,
) -> DataFrame:
    """Every year's season-window topic requests per coordinate pair."""
    md = key_month_day("created_date_key")
    rows = topic_rows(view, topic).where(md.between(window.start_md, window.end_md))
    return (
        rows.withColumn("year", key_year("created_date_key"))
        .groupBy("year", *SITE)
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.min("incident_address").alias("incident_address"),
        )
        .select(
            "year",
            "latitude",
            "longitude",
            "request_count",
            "incident_address",
            (F.col("request_count") >= F.lit(min_count)).alias("is_hotspot"),
        )
    )


def hotspot_persistence(history: DataFrame, min_years: int = 2) -> DataFrame:
    """Pairs that were season hotspots in at least `min_years` years."""
    return (
        history.groupBy(*SITE)
        .agg(
            F.count_if("is_hotspot").alias("hotspot_years"),
            F.min(F.when(F.col("is_hotspot"), F.col("year"))).alias("first_year"),
            F.max(F.when(F.col("is_hotspot"), F.col("year"))).alias("last_year"),
            F.sum("request_count").cast("bigint").alias("total_requests"),
            F.min("incident_address").alias("incident_address"),
        )
        .where(F.col("hotspot_years") >= F.lit(min_years))
    )


def season_share(
    view: DataFrame, topic: Topic = Topic(), window: SeasonWindow = SeasonWindow()
) -> DataFrame:
    """Per year and pair, the share of the year's topic requests inside the window."""
    md = key_month_day("created_date_key")
    inside = md.between(window.start_md, window.end_md)
    return (
        topic_rows(view, topic)
        .withColumn("year", key_year("created_date_key"))
        .groupBy("year", *SITE)
        .agg(F.count(F.lit(1)).alias("year_requests"), F.count_if(inside).alias("window_requests"))
        .withColumn(
            "window_share", F.col("window_requests").cast("double") / F.col("year_requests")
        )
    )


def season_daily_counts(
    view: DataFrame, topic: Topic = Topic(), window: SeasonWindow = SeasonWindow(915, 1015)
) -> DataFrame:
    """Topic requests per created day within a month-day range of every year."""
    md = key_month_day("created_date_key")
    return (
        topic_rows(view, topic)
        .where(md.between(window.start_md, window.end_md))
        .groupBy("created_date_key")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("created_date_key", key_year("created_date_key").alias("year"), "requests")
    )
