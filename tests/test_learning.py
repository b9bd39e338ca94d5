"""The learned models meet their quality laws on held-out years, and the forecast is exact."""

from __future__ import annotations

import math

import pytest

from requestlens.plans import learning as ML
from requestlens.plans import model as M
from requestlens.sources.tables import read_history
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2.0


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolution_time_model_beats_category_median(spark, folder):
    star = M.build_star(read_history(spark, data_dir(folder)))
    rows = ML.resolution_features(star.fact, star.dim_location).select(
        "unique_key", "complaint_type", "year", "days"
    ).collect()
    train = [r for r in rows if r.year < 2024]
    test = {r.unique_key: r for r in rows if r.year >= 2024}
    by_type = {}
    for r in train:
        by_type.setdefault(r.complaint_type, []).append(r.days)
    medians = {k: _median(v) for k, v in by_type.items()}
    overall = _median([r.days for r in train])
    pred = dict(ML.resolution_time_model(star.fact, star.dim_location).collect())
    assert set(pred) == set(test)
    model = sum(abs(pred[k] - r.days) for k, r in test.items()) / len(test)
    base = sum(abs(medians.get(r.complaint_type, overall) - r.days) for r in test.values()) / len(test)
    assert model <= base + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_action_model_beats_category_rate(spark, folder):
    star = M.build_star(read_history(spark, data_dir(folder)))
    rows = ML.action_features(star.view).collect()
    train = [r for r in rows if r.year < 2024]
    test = {r.unique_key: r for r in rows if r.year >= 2024}
    sums = {}
    for r in train:
        s = sums.setdefault(r.complaint_type, [0, 0])
        s[0] += r.label
        s[1] += 1
    rates = {k: a / n for k, (a, n) in sums.items()}
    overall = sum(r.label for r in train) / len(train)

    def ll(p, y):
        p = min(max(p, 0.001), 0.999)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    out = {r.unique_key: r for r in ML.action_likelihood_model(star.view).collect()}
    assert set(out) == set(test)
    assert all(0.0 <= r.probability <= 1.0 for r in out.values())
    assert all(out[k].label == test[k].label for k in test)
    model = sum(ll(out[k].probability, r.label) for k, r in test.items()) / len(test)
    base = sum(ll(rates.get(r.complaint_type, overall), r.label) for r in test.values()) / len(test)
    assert model <= base + 1e-9


def test_group_median_is_exact(spark):
    values = [("a", v) for v in (5, 1, 3, 3, 9, 2)] + [("b", 7)] + [("c", v) for v in (4, 8)]
    df = spark.createDataFrame(values, "k string, v int")
    got = {r.k: r._median for r in ML.group_median(df, ["k"], "v").collect()}
    assert got == {"a": 3.0, "b": 7.0, "c": 6.0}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_season_forecast_is_a_weighted_mean_of_zero_filled_seasons(spark, folder):
    star = M.build_star(read_history(spark, data_dir(folder)))
    from requestlens.plans.analyses import season_site_history

    hist = season_site_history(star.view).collect()
    latest = max(r.year for r in hist)
    per_site = {}
    for r in hist:
        per_site.setdefault((r.latitude, r.longitude), {})[r.year] = (r.request_count, r.is_hotspot)
    got = {(r.latitude, r.longitude): r for r in ML.season_count_forecast(star.view).collect()}
    expected = {k for k, years in per_site.items() if any(h for _, h in years.values())}
    assert set(got) == expected
    for k in expected:
        years = per_site[k]
        first = min(years)
        num = sum(years.get(y, (0, False))[0] * 0.5 ** (latest - y) for y in range(first, latest + 1))
        den = sum(0.5 ** (latest - y) for y in range(first, latest + 1))
        assert got[k].forecast == pytest.approx(num / den)
        assert got[k].forecast_year == latest + 1
