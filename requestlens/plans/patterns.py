"""Patterns in time and place: seasons of complaints, incidents, recurrence, and spellings of addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.config import ACTION_PHRASE, HOTSPOT_MIN_COUNT, HOTSPOT_PERIOD, Period, Topic
from requestlens.functions import percentage
from requestlens.plans.analyses import hotspots, in_period

KIND = ["complaint_type", "descriptor"]
DAYS_OF_YEAR = 365


def _day(key: str) -> Column:
    """The date that a yyyyMMdd key stands for."""
    return F.to_date(F.col(key).cast("string"), "yyyyMMdd")


def _acted() -> Column:
    return F.coalesce(F.col("resolution_description_1").contains(ACTION_PHRASE), F.lit(False))


def _lift(inside: Column, outside: Column, days: int, other_days: int) -> Column:
    """Requests per day inside against outside, NULL without any outside."""
    return F.when(outside > 0, (inside / F.lit(float(days))) / (outside / F.lit(float(other_days))))


def address_normalization_report(clean: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Location rows whose addresses differ only by letter case or trailing spaces, with their requests.

    `place` is the address in lower case without trailing spaces (U+0020).
    """
    requests = clean.where("incident_address IS NOT NULL").groupBy("incident_address").agg(F.count(F.lit(1)).alias("requests"))
    rows = dim_location.select("incident_address", "location_key").join(requests, "incident_address")
    rows = rows.withColumn("place", F.lower(F.rtrim("incident_address")))
    several = rows.groupBy("place").agg(F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    return rows.join(several, "place").select("place", "incident_address", "location_key", "requests", "spellings")


def hotspot_season_lift(
    view: DataFrame, topic: Topic = Topic(), period: Period = HOTSPOT_PERIOD, min_count: int = HOTSPOT_MIN_COUNT
) -> DataFrame:
    """Per kind of complaint at hotspot addresses: requests in the period and on the year's other days, and the lift.

    The period must lie within one calendar year.
    """
    year = period.start_key // 10_000
    first, last = (F.to_date(F.lit(str(k)), "yyyyMMdd") for k in (period.start_key, period.end_key))
    days = F.date_diff(last, first) + 1
    all_days = F.date_diff(F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    spots = hotspots(view, topic, period, min_count).select("incident_address")
    rows = view.where(F.col("created_date_key").between(year * 10_000, year * 10_000 + 1231)).join(spots, "incident_address", "left_semi")
    counts = rows.groupBy(*KIND).agg(F.count_if(in_period(period)).alias("period_requests"), F.count_if(~in_period(period)).alias("other_requests"))
    lift = (F.col("period_requests") / days) / (F.col("other_requests") / (all_days - days))
    return counts.withColumn("lift", F.when(F.col("other_requests") > 0, lift))


def request_incidents(view: DataFrame, gap_days: int = 7) -> DataFrame:
    """Requests about one address and kind of complaint, grouped while no gap is longer than `gap_days`.

    Requests are first added up per day, so an address with very many
    requests has no more rows than days when its days are put in order.
    """
    key = ["incident_address", *KIND]
    days = view.withColumn("day", _day("created_date_key")).groupBy(*key, "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_acted()).alias("actions"),
        F.count_if(F.col("closed_date_key").isNull()).alias("open_requests"),
    )
    in_order = Window.partitionBy(*key).orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    days = days.withColumn("_starts", starts.cast("int")).withColumn("_incident", F.sum("_starts").over(in_order))
    return days.groupBy(*key, "_incident").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        *[F.sum(c).alias(c) for c in ("requests", "actions", "open_requests")],
    ).drop("_incident")


def recurrence_after_closing(view: DataFrame, follow_up_days: int = 30) -> DataFrame:
    """How often the same complaint returned to an address soon after a request was closed, with and without action.

    The next creation day after a closing day decides, and both are put in
    order per address and kind of complaint, after counting requests per day.
    """
    key = ["incident_address", "complaint_type"]
    rows = view.select(*key, _day("created_date_key").alias("created"), _day("closed_date_key").alias("closed"), _acted().alias("action"))
    latest = rows.agg(F.max("created")).scalar()
    closed = rows.where((F.col("closed") >= F.col("created")) & (F.date_add("closed", follow_up_days) <= latest))
    closed = closed.groupBy(*key, "action", F.col("closed").alias("day")).agg(F.count(F.lit(1)).alias("requests"))
    created = rows.select(*key, F.col("created").alias("day"), F.col("created")).distinct()
    later = Window.partitionBy(*key).orderBy("day").rangeBetween(1, follow_up_days)
    both = closed.unionByName(created, allowMissingColumns=True).withColumn("day", F.date_diff("day", F.lit("1970-01-01").cast("date")))
    both = both.withColumn("_returns", F.count("created").over(later) > 0).where("requests IS NOT NULL")
    counts = both.groupBy("complaint_type", "action").agg(
        F.sum("requests").alias("requests"), F.coalesce(F.sum(F.when(F.col("_returns"), F.col("requests"))), F.lit(0)).alias("recurred")
    )
    return counts.withColumn("recurrence_rate", percentage(F.col("recurred"), F.col("requests")))


def complaint_seasons(view: DataFrame, window_days: int = 7) -> DataFrame:
    """Per kind of complaint, the run of month-days with the most requests, all years pooled.

    The year is a ring of 365 days, with 29 February counted as the 28th. Sums
    run over at most 365 rows per kind, however many requests it has.
    """
    day = _day("created_date_key")
    leap_day = F.date_format(day, "MMdd") == "0229"
    # The place of the month-day in a year without a leap day.
    place = F.dayofyear(F.to_date(F.concat(F.lit("2001"), F.when(leap_day, "0228").otherwise(F.date_format(day, "MMdd"))), "yyyyMMdd"))
    by_day = view.groupBy(*KIND, place.alias("place")).agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.year(day)).alias("years"))
    # Every day counts for the runs that start on it or up to window_days - 1 days before.
    start = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    runs = by_day.withColumn("_back", start).withColumn("start", F.pmod(F.col("place") - 1 - F.col("_back"), F.lit(DAYS_OF_YEAR)) + 1)
    runs = runs.groupBy(*KIND, "start").agg(
        F.sum("n").alias("season_requests"), F.size(F.array_distinct(F.flatten(F.collect_list("years")))).cast("long").alias("season_years")
    )
    best = runs.groupBy(*KIND).agg(
        F.max_by(F.struct("start", "season_requests", "season_years"), F.struct("season_requests", -F.col("start"))).alias("s")
    )
    totals = by_day.groupBy(*[F.col(k).alias(f"_{k}") for k in KIND]).agg(F.sum("n").alias("requests"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KIND]
    return best.join(totals, same).select(
        *KIND,
        F.date_format(F.date_add(F.lit("2001-01-01").cast("date"), F.col("s.start") - 1), "MM-dd").alias("season_start"),
        "requests",
        "s.season_requests",
        "s.season_years",
        _lift(F.col("s.season_requests"), F.col("requests") - F.col("s.season_requests"), window_days, DAYS_OF_YEAR - window_days).alias("lift"),
    )
