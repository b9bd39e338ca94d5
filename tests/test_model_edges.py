"""Edge cases of cleaning, modelling, checks and publishing, on rows built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import os
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from requestlens.functions import percentage
from requestlens.operators.relational import top_k_with_ties
from requestlens.plans import analyses as A
from requestlens.plans import model as M
from requestlens.schemas import HISTORY_SCHEMA, RAW_TEXT_FIELDS
from requestlens.sources.tables import read_history
from tests.conftest import assert_same_rows, data_dir

# A request record made up for the test, shaped like one the source returns.
BASE = {
    "unique_key": "70412398",
    "created_date": "2022-10-01T08:15:30.000",
    "closed_date": "2022-10-01T11:40:05.000",
    "agency": "TEST",
    "complaint_type": "Animal-Abuse",
    "descriptor": "Tortured",
    "location_type": "Park/Playground",
    "incident_zip": "11239",
    "incident_address": "14 EXAMPLE TERRACE",
    "cross_street_1": "FIRST SAMPLE STREET",
    "cross_street_2": "SECOND SAMPLE STREET",
    "borough": "BROOKLYN",
    "status": "Closed",
    "resolution_description": "An inspector came by and found nothing to do.",
    "latitude": "40.65125",
    "longitude": "-73.94875",
}
LOCATION = ("40.65125", "-73.94875", '{"address": "14 EXAMPLE TERRACE"}')


def history(spark, *changes, extract_id=1):
    rows = []
    for change in changes:
        rec = dict(BASE)
        loc = change.pop("location", LOCATION)
        rec.update(change)
        values = [rec.get(f) for f in RAW_TEXT_FIELDS]
        location = None if loc is None else Row(latitude=loc[0], longitude=loc[1], human_address=loc[2])
        rows.append(tuple(values) + (location, rec.get("extract_id", extract_id), dt.datetime(2024, 1, 2)))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-10-01T08:15:30.000", dt.date(2022, 10, 1)),
        ("2022-10-01", dt.date(2022, 10, 1)),
        ("N/A", None),
        ("", None),
        ("2022-13-01T00:00:00.000", None),
        ("2022-02-30T00:00:00.000", None),
        ("10/01/2022", None),
        ("2022-10-01 08:15:30", None),
        (None, None),
    ],
)
def test_date_parsing(spark, text, expected):
    out = M.clean_requests(history(spark, {"created_date": text})).collect()[0]
    assert out.created_date == expected


def test_missing_closed_date_column_gives_null_key(spark):
    raw = history(spark, {}).drop("closed_date")
    star = M.build_star(M.ensure_columns(raw).select(*HISTORY_SCHEMA.fieldNames()))
    assert star.fact.collect()[0].closed_date_key is None


@pytest.mark.parametrize(
    "location, expected",
    [(None, None), (("", "-73.9", "{}"), None), (("abc", "-73.9", "{}"), None), (("40.5", "-73.9", "{}"), 40.5)],
)
def test_coordinates_come_from_location_only(spark, location, expected):
    out = M.clean_requests(history(spark, {"location": location, "latitude": "40.1"})).collect()[0]
    assert out.latitude == expected


@pytest.mark.parametrize(
    "length, pieces",
    [(None, (None, None)), (0, (0, 0)), (256, (256, 0)), (257, (256, 1)), (512, (256, 256)), (513, (256, 256))],
)
def test_text_pieces(spark, length, pieces):
    text = None if length is None else "é" * length
    out = M.clean_requests(history(spark, {"resolution_description": text})).collect()[0]
    got = tuple(None if p is None else len(p) for p in (out.resolution_description_1, out.resolution_description_2))
    assert got == pieces


def test_closed_later_gives_two_days_and_none_between(spark):
    star = M.build_star(history(spark, {"closed_date": "2022-10-05T00:00:00.000"}))
    assert sorted(r.date_key for r in star.dim_date.collect()) == [20221001, 20221005]


def test_surviving_location_row_and_rejections(spark):
    rows = history(
        spark,
        {"unique_key": "1", "incident_zip": None},
        {"unique_key": "2", "incident_zip": "11239"},
        {"unique_key": "3", "incident_zip": "11211"},
        {"unique_key": "4", "incident_address": "9 ONLY NULL ZIP", "incident_zip": None},
        {"unique_key": "5", "created_date": "N/A"},
        {"unique_key": "6", "incident_address": None},
    )
    star = M.build_star(rows)
    assert sorted(r.unique_key for r in star.fact.collect()) == ["2"]
    reasons = {r.unique_key: r.reason for r in star.rejected.collect()}
    assert reasons == {"1": "no_zip", "3": "zip_mismatch", "4": "no_zip", "6": "no_address"}
    dims = {r.incident_address: r for r in star.dim_location.collect()}
    assert dims["14 EXAMPLE TERRACE"].incident_zip == "11239"
    assert dims["9 ONLY NULL ZIP"].location_key is None


def test_snapshot_takes_latest_extract(spark):
    rows = history(spark, {"status": "Open", "extract_id": 1}, {"status": "Closed", "extract_id": 3}, {"status": "Open", "extract_id": 2})
    from requestlens.plans.snapshot import current_requests

    got = current_requests(rows).collect()
    assert [(r.status, r.extract_id) for r in got] == [("Closed", 3)]


def test_fact_plus_rejected_equals_scope(spark):
    star = M.build_star(read_history(spark, data_dir("odd")))
    scope = star.clean.count()
    assert star.fact.count() + star.rejected.count() == scope
    keys = star.fact.select("unique_key").union(star.rejected.select("unique_key"))
    assert keys.distinct().count() == scope


def test_results_do_not_depend_on_partitioning(spark):
    hist = read_history(spark, data_dir("odd"))
    a = A.action_rate(M.build_star(hist).view).collect()
    b = A.action_rate(M.build_star(hist.repartition(13, "incident_zip")).view).collect()
    assert_same_rows(a, b, "repartitioned")


@pytest.mark.parametrize("part, whole, expected", [(0, 3, "0.00"), (1, 3, "33.33"), (1, 32, "3.13"), (3, 3, "100.00"), (2, 3, "66.67")])
def test_percentage_rounds_half_up(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(percentage("p", "w")).collect()[0][0] == Decimal(expected)


def test_action_phrase_rules(spark):
    texts = ["The agency took action.", "Took Action", "x" * 250 + "took action", None]
    rows = history(spark, *[{"unique_key": str(i), "resolution_description": t} for i, t in enumerate(texts)])
    view = M.build_star(rows).view.withColumn("created_date_key", F.lit(20220930))
    rates = A.action_rate(view, min_count=1).collect()
    assert [(r.count_of_descriptor, r.sum_of_actions, str(r.action_rate)) for r in rates] == [(4, 1, "25.00")]


def test_hotspot_threshold_and_periods(spark):
    nine = [{"unique_key": f"a{i}", "incident_address": "1 A ST", "location": ("40.1", "-73.1", "{}")} for i in range(9)]
    ten = [{"unique_key": f"b{i}", "incident_address": "2 B ST", "location": ("40.2", "-73.2", "{}")} for i in range(10)]
    days = [("2022-09-27", "c1"), ("2022-09-28", "c2"), ("2022-10-03", "c3"), ("2022-10-04", "c4"), ("2022-10-05", "c5")]
    edge = [{"unique_key": k, "created_date": d + "T10:00:00.000", "incident_address": "3 C ST", "location": ("40.3", "-73.3", "{}")} for d, k in days]
    view = M.build_star(history(spark, *nine, *ten, *edge)).view
    spots = A.hotspots(view).collect()
    assert [(r.incident_address, r.count_of_the_location) for r in spots] == [("2 B ST", 10)]
    mix = A.hotspots(view, min_count=1).where(F.col("incident_address") == "3 C ST").collect()
    assert mix[0].count_of_the_location == 3
    assert sum(r.request_count for r in A.resolution_mix(view.where(F.col("incident_address") == "3 C ST")).collect()) == 2


def test_two_hotspots_with_one_address_count_once(spark):
    view = spark.createDataFrame(
        [(str(i), 20220930, None, 1, "Animal Abuse", "Tortured", "SAME ST", 40.0 + (i % 2), -73.0, None, None) for i in range(20)],
        "unique_key string, created_date_key int, closed_date_key int, complaint_type_key int, complaint_type string, "
        "descriptor string, incident_address string, latitude double, longitude double, "
        "resolution_description_1 string, resolution_description_2 string",
    )
    assert len(A.hotspots(view).collect()) == 2
    assert A.hotspot_breakdown(view).collect()[0].count_of_descriptor == 20


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 31), ("b", 31), ("c", 20), ("d", 19)], "site string, n long")
    got = sorted((r.site, r.rank) for r in top_k_with_ties(df, "n", 1, "rank").collect())
    assert got == [("a", 1), ("b", 1)]
    got = sorted((r.site, r.rank) for r in top_k_with_ties(df, "n", 3, "rank").collect())
    assert got == [("a", 1), ("b", 1), ("c", 3)]


def test_reopened_requests(spark):
    from requestlens.plans.history import reopened_requests

    rows = history(
        spark,
        {"unique_key": "1", "status": "Open", "extract_id": 1},
        {"unique_key": "1", "status": "Closed", "extract_id": 2},
        {"unique_key": "1", "status": "In Progress", "extract_id": 4},
        {"unique_key": "1", "status": "Closed", "extract_id": 5},
        {"unique_key": "1", "status": None, "extract_id": 6},
        {"unique_key": "2", "status": "Closed", "extract_id": 1},
        {"unique_key": "2", "status": "Closed", "extract_id": 2},
    )
    assert [tuple(r) for r in reopened_requests(rows).collect()] == [("1", 2, 4)]


def test_star_can_be_queried_in_sql(spark):
    from requestlens.sources.views import sql_views, star_views

    star = M.build_star(read_history(spark, data_dir("sf0.001")))
    query = """
        SELECT complaint_type, created_date_key DIV 10000 AS year, COUNT(*) AS requests
        FROM analysis_view GROUP BY ALL
    """
    got = {(r[0], r[1]): r[2] for r in sql_views(spark, star_views(star), query).collect()}
    want = Counter((r.complaint_type, r.created_date_key // 10000) for r in star.view.collect())
    assert got == dict(want)
