"""Models learned from the fact: days to close, chance of action, next season's count.

Both classifiers are hierarchical group statistics rather than opaque
learners: a prediction comes from the finest feature group that has enough
training rows, backing off to coarser groups. How fine to go is chosen per
category on held-out years, so a category whose
descriptors carry no signal keeps the plain category statistic. All
statistics are group-by aggregations (medians by a bounded-memory
quantile sketch), joined back to the rows they score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.config import ACTION_PHRASE, HOTSPOT_MIN_COUNT, SeasonWindow, Topic
from requestlens.functions import contains_action, key_to_date
from requestlens.plans.analyses import season_site_history

TIME_CHAIN: tuple[tuple[str, ...], ...] = (
    ("complaint_type",),
    ("complaint_type", "descriptor"),
    ("complaint_type", "descriptor", "location_type"),
    ("complaint_type", "descriptor", "location_type", "incident_zip"),
)
ACTION_CHAIN: tuple[tuple[str, ...], ...] = (
    ("complaint_type",),
    ("complaint_type", "descriptor"),
    ("complaint_type", "descriptor", "month"),
)


def _year(c: str = "created_date_key") -> Column:
    return F.floor(F.col(c) / 10000).cast("int")


def resolution_features(fact: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Closed fact rows with what is known at creation, and days to close."""
    created = key_to_date("created_date_key")
    loc = dim_loc.select("location_key", "location_type", "incident_zip")
    return (
        fact.where(F.col("closed_date_key").isNotNull())
        .join(loc, "location_key", "left")
        .select(
            "unique_key",
            "complaint_type",
            "descriptor",
            "location_type",
            "incident_zip",
            F.month(created).alias("month"),
            F.dayofweek(created).alias("weekday"),
            _year().alias("year"),
            F.datediff(key_to_date("closed_date_key"), created).alias("days"),
        )
    )


def group_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of an integer column per group, from a histogram.

    The median of n values is the mean of the values at ranks
    floor((n+1)/2) and floor(n/2)+1. The histogram (keys, value, count)
    aggregates on the map side and has one row per distinct value, so no
    group's raw rows are gathered in one task. Returns keys, `_median`, `_rows`.
    """
    keys = list(keys)
    hist = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return hist.groupBy(*keys).agg(
        (
            (F.min(F.when(F.col("_cum") >= lo, F.col(value))) + F.min(F.when(F.col("_cum") >= hi, F.col(value))))
            / F.lit(2.0)
        ).alias("_median"),
        F.max("_n").alias("_rows"),
    )


def group_mean(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean of a column per group. Returns keys, `_mean`, `_rows`."""
    return rows.groupBy(*keys).agg(
        F.avg(F.col(value).cast("double")).alias("_mean"), F.count(F.lit(1)).alias("_rows")
    )


def _with_level_stats(
    rows: DataFrame, train: DataFrame, chain: Sequence[Sequence[str]], stat, min_rows: int
) -> DataFrame:
    """Add `_s{i}` per level: the statistic of the row's level-i group.

    Level 0 (the category) always applies; finer groups with fewer than
    `min_rows` training rows give NULL, so the prediction backs off.

    `stat(train, keys)` returns keys, the statistic as its second column and `_rows`.
    """
    out = rows
    for i, keys in enumerate(chain):
        table = stat(train, keys)
        value = [c for c in table.columns if c not in keys and c != "_rows"][0]
        if i > 0:
            table = table.where(F.col("_rows") >= min_rows)
        stats = table.select(*keys, F.col(value).alias(f"_s{i}"))
        out = out.join(stats, list(keys), "left")
    return out


def _backoff(depth: int) -> Column:
    """The finest available statistic at or above level `depth`."""
    return F.coalesce(*[F.col(f"_s{i}") for i in range(depth, -1, -1)])


def _choose_depth(scored: DataFrame, depths: int, loss, margin: float) -> DataFrame:
    """Per category, the depth with the smallest mean validation loss.

    A deeper level must beat the best shallower one by `margin` (relative),
    so that noise in the held-out years does not select it.
    """
    losses = scored.groupBy("complaint_type").agg(
        *[F.avg(loss(_backoff(d))).alias(f"_l{d}") for d in range(depths)]
    )
    best = F.lit(0)
    best_loss = F.col("_l0")
    for d in range(1, depths):
        better = F.col(f"_l{d}") < best_loss * F.lit(1.0 - margin)
        best = F.when(better, F.lit(d)).otherwise(best)
        best_loss = F.when(better, F.col(f"_l{d}")).otherwise(best_loss)
    return losses.select("complaint_type", best.alias("_depth"))


def _apply_depth(scored: DataFrame, depth_by_type: DataFrame, depths: int, fallback: Column) -> Column:
    pick = F.lit(None).cast("double")
    for d in range(depths - 1, -1, -1):
        pick = F.when(F.col("_depth") == d, _backoff(d)).otherwise(pick)
    return F.coalesce(pick, _backoff(0), fallback)


def _fit_predict(
    rows: DataFrame,
    stat,
    chain: Sequence[Sequence[str]],
    loss,
    min_rows: int,
    train_before: int,
    margin: float,
    validation_years: int = 3,
) -> DataFrame:
    train = rows.where(F.col("year") < train_before)
    depths = len(chain)
    folds = None
    for v in range(train_before - validation_years, train_before):
        scored_v = _with_level_stats(
            train.where(F.col("year") == v), train.where(F.col("year") < v), chain, stat, min_rows
        )
        folds = scored_v if folds is None else folds.unionByName(scored_v)
    chosen = _choose_depth(folds, depths, loss, margin)
    overall_table = stat(train.withColumn("_all", F.lit(1)), ["_all"])
    overall = overall_table.select([c for c in overall_table.columns if c not in ("_all", "_rows")][0]).scalar()
    test = rows.where(F.col("year") >= train_before)
    scored = _with_level_stats(test, train, chain, stat, min_rows).join(
        F.broadcast(chosen), "complaint_type", "left"
    )
    return scored.withColumn("_prediction", _apply_depth(scored, chosen, depths, overall))


def resolution_time_model(
    fact: DataFrame,
    dim_loc: DataFrame,
    train_before: int = 2024,
    min_rows: int = 30,
    margin: float = 0.02,
) -> DataFrame:
    """Predicted days to close for every closed request created from `train_before` on.

    Trained on requests created before that year; the statistic is the
    median, which minimizes absolute error.
    """
    rows = resolution_features(fact, dim_loc)
    scored = _fit_predict(
        rows,
        lambda df, keys: group_median(df, keys, "days"),
        TIME_CHAIN,
        lambda p: F.abs(p - F.col("days")),
        min_rows,
        train_before,
        margin,
    )
    return scored.select("unique_key", F.col("_prediction").alias("predicted_days"))


def action_features(view: DataFrame, phrase: str = ACTION_PHRASE) -> DataFrame:
    """View rows with resolution text, the action label and creation-time features."""
    created = key_to_date("created_date_key")
    return view.where(F.col("resolution_description_1").isNotNull()).select(
        "unique_key",
        "complaint_type",
        "descriptor",
        F.month(created).alias("month"),
        _year().alias("year"),
        contains_action("resolution_description_1", phrase).cast("int").alias("label"),
    )


def _clip(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(0.001)), F.lit(0.999))


def action_likelihood_model(
    view: DataFrame,
    train_before: int = 2024,
    min_rows: int = 30,
    margin: float = 0.02,
    phrase: str = ACTION_PHRASE,
) -> DataFrame:
    """Probability of action for every request with resolution text created from `train_before` on.

    The statistic is the group's action rate; finer groups are used only
    when they have `min_rows` training rows and the held-out years show
    they lower the log loss for that category.
    """
    rows = action_features(view, phrase)

    def log_loss(p: Column) -> Column:
        q = _clip(p)
        return -(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))

    scored = _fit_predict(
        rows,
        lambda df, keys: group_mean(df, keys, "label"),
        ACTION_CHAIN,
        log_loss,
        min_rows,
        train_before,
        margin,
    )
    return scored.select(
        "unique_key", F.col("_prediction").alias("probability"), F.col("label").cast("int").alias("label")
    )


def season_count_forecast(
    view: DataFrame,
    topic: Topic = Topic(),
    window: SeasonWindow = SeasonWindow(),
    min_count: int = HOTSPOT_MIN_COUNT,
    smoothing: float = 0.5,
) -> DataFrame:
    """Next season's topic requests per site that has been a season hotspot.

    The forecast is an exponentially weighted mean of the site's season
    counts from its first season to the latest season in the data, seasons
    without requests counting 0; weights fall by (1 - smoothing) per year
    back. The weight total is a geometric sum, so missing seasons need no
    rows of their own.
    """
    hist = season_site_history(view, topic, window, min_count)
    latest = hist.agg(F.max("year")).scalar()
    decay = 1.0 - smoothing
    age = (latest - F.col("year")).cast("double")
    per_site = hist.groupBy("latitude", "longitude").agg(
        F.count_if("is_hotspot").alias("hotspot_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("seasons_with_requests"),
        F.sum(F.when(F.col("year") == latest, F.col("request_count")).otherwise(0)).cast("bigint").alias(
            "last_count"
        ),
        F.sum(F.col("request_count") * F.pow(F.lit(decay), age)).alias("_weighted"),
        F.min("incident_address").alias("incident_address"),
    )
    span = (latest - F.col("first_year") + 1).cast("double")
    weights = (F.lit(1.0) - F.pow(F.lit(decay), span)) / F.lit(1.0 - decay)
    return per_site.where(F.col("hotspot_years") > 0).select(
        "latitude",
        "longitude",
        "incident_address",
        "first_year",
        "last_year",
        "seasons_with_requests",
        "hotspot_years",
        "last_count",
        (latest + 1).cast("int").alias("forecast_year"),
        (F.col("_weighted") / weights).alias("forecast"),
    )
