"""Versions and change feed follow the state after every single extract."""

from __future__ import annotations

import datetime as dt
import random

from requestlens.plans import versions as V
from requestlens.plans import sql
from requestlens.schemas import RAW_FIELDS
from requestlens.sources.tables import read_history
from tests.conftest import data_dir, duck, normalized


def _facts(con, table):
    """F(E) for every extract of a DuckDB table of history rows."""
    fact = sql.reference_sql("fact_service_request")
    for (extract,) in con.sql(f"SELECT DISTINCT extract_id FROM {table} ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW service_requests AS SELECT * FROM {table} WHERE extract_id <= {extract}")
        yield extract, {r[0]: r for r in con.sql(fact).fetchall()}


def _assert_feed(changes, facts):
    by_extract = {}
    for r in changes:
        by_extract.setdefault(r["extract_id"], []).append(r)
    state = {}
    for extract, want in facts:
        for r in by_extract.pop(extract, []):
            row = tuple(r)[2:]
            assert {"insert": r.unique_key not in state, "update": state.get(r.unique_key) not in (None, row), "delete": r.unique_key in state}[r.change]
            if r.change == "delete":
                assert row[1:] == (None,) * 7
                del state[r.unique_key]
            else:
                state[r.unique_key] = row
        assert state == want, extract
    assert not by_extract


def test_versions_give_the_snapshot_after_every_extract(spark):
    con = duck(data_dir("odd"))
    versions = V.request_versions(read_history(spark, data_dir("odd"))).collect()
    fields = ", ".join(RAW_FIELDS)
    for (extract,) in con.sql("SELECT DISTINCT extract_id FROM service_requests ORDER BY 1").fetchall():
        want = con.sql(
            f"SELECT {fields} FROM service_requests WHERE extract_id <= {extract} "
            "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY extract_id DESC) = 1"
        ).fetchall()
        valid = [tuple(r)[:-2] for r in versions if r.valid_from <= extract and (r.valid_to is None or r.valid_to > extract)]
        assert normalized(valid) == normalized(want), extract


def test_a_zip_that_stays_is_one_span(spark):
    """Made up for the test: new requests keep coming to an address, and its ZIP changes once."""
    rows = [(str(9 - e), "1 A ST", "11201" if e < 6 else "11202", e, V.OPEN) for e in range(1, 8)]
    rows = spark.createDataFrame(rows, "unique_key string, incident_address string, incident_zip string, valid_from long, end long")
    (found,) = V.surviving_zips(rows, range(1, 8)).collect()
    assert sorted(map(tuple, found.zips)) == [("11201", 1, 6), ("11202", 6, V.OPEN)]
