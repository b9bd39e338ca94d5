"""Approximate and graph jobs checked against brute force on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from requestlens import jobs
from requestlens.operators.components import connected_components
from requestlens.operators.geo import EARTH_RADIUS_M
from requestlens.plans import model as M
from requestlens.sources.tables import read_history
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_site_clusters_match_all_pairs(spark, folder):
    tables = data_dir(folder)
    clean = M.scope_rows(read_history(spark, tables))
    rows = clean.where(
        (F.col("complaint_type") == "Animal Abuse")
        & (F.col("descriptor") == "Tortured")
        & F.col("created_date").between("2022-09-28", "2022-10-04")
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select("latitude", "longitude").collect()
    counts = {}
    for r in rows:
        counts[(r[0], r[1])] = counts.get((r[0], r[1]), 0) + 1
    points = sorted(counts)
    uf = UnionFind()
    for i, a in enumerate(points):
        uf.find(a)
        for b in points[i + 1:]:
            if haversine(a, b) <= 150.0:
                uf.union(a, b)
    got = {(r.latitude, r.longitude): r for r in jobs.site_clusters(spark, tables).collect()}
    assert set(got) == set(points)
    members = {}
    for p in points:
        members.setdefault(uf.find(p), []).append(p)
    for root, pts in members.items():
        for p in pts:
            r = got[p]
            assert (r.cluster_lat, r.cluster_lon) == root
            assert r.requests == counts[p]
            assert r.cluster_points == len(pts)
            assert r.cluster_requests == sum(counts[q] for q in pts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_address_groups_match_union_find(spark, folder):
    tables = data_dir(folder)
    clean = M.scope_rows(read_history(spark, tables))
    ties = clean.where(
        F.col("incident_address").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("incident_address", "latitude", "longitude").distinct().collect()
    uf = UnionFind()
    for a, lat, lon in ties:
        uf.union(("a", a), ("p", lat, lon))
    groups = {}
    for node in list(uf.parent):
        groups.setdefault(uf.find(node), []).append(node)
    expected = {}
    for nodes in groups.values():
        addrs = sorted(n[1] for n in nodes if n[0] == "a")
        pairs = [n for n in nodes if n[0] == "p"]
        for a in addrs:
            expected[a] = (addrs[0], len(addrs), len(pairs))
    got = {r.incident_address: (r.group_address, r.group_size, r.group_pairs) for r in jobs.address_groups(spark, tables).collect()}
    assert got == expected


def test_components_on_a_chain_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 12)], "node long")
    chain = [(i, i + 1) for i in range(1, 9)]
    edges = spark.createDataFrame(chain + [(10, 10)], "src long, dst long")
    got = dict(connected_components(nodes, edges).collect())
    assert got == {**{i: 1 for i in range(1, 10)}, 10: 10, 11: 11}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_addresses_within_bounds(spark, folder):
    tables = data_dir(folder)
    star = M.build_star(read_history(spark, tables))
    from requestlens.plans.analyses import join_calendar

    exact = {
        (r[0], r[1]): r[2]
        for r in join_calendar(star.view, star.dim_date)
        .groupBy("complaint_type", "year")
        .agg(F.count_distinct("incident_address"))
        .collect()
    }
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_addresses(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.10 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, folder):
    tables = data_dir(folder)
    fact = jobs.fact_service_request(spark, tables)
    days = {}
    for r in fact.where(F.col("closed_date_key").isNotNull()).select(
        "complaint_type",
        F.datediff(F.to_date(F.col("closed_date_key").cast("string"), "yyyyMMdd"),
                   F.to_date(F.col("created_date_key").cast("string"), "yyyyMMdd")),
    ).collect():
        days.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_resolution_quantiles(spark, tables).collect():
        values = sorted(days[r.complaint_type])
        n = len(values)
        assert r.closed_requests == n
        for q, v in ((0.5, r.median_days), (0.9, r.p90_days)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_addresses_meet_their_bounds(spark, folder):
    tables = data_dir(folder)
    rows = read_history(spark, tables).where(F.col("incident_address").isNotNull())
    n = rows.count()
    exact = dict(rows.groupBy("incident_address").count().collect())
    got = dict(jobs.approx_heavy_addresses(spark, tables).collect())
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.005 * n:
            assert a not in got
    for a, est in got.items():
        assert abs(est - exact[a]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_cluster_hotspots_sum_their_clusters(spark, folder):
    tables = data_dir(folder)
    clusters = jobs.site_clusters(spark, tables).collect()
    totals = {}
    for r in clusters:
        totals[(r.cluster_lat, r.cluster_lon)] = (r.cluster_points, r.cluster_requests)
    got = {(r.cluster_lat, r.cluster_lon): (r.cluster_points, r.cluster_requests) for r in jobs.cluster_hotspots(spark, tables).collect()}
    assert got == {k: v for k, v in totals.items() if v[1] >= 10}
