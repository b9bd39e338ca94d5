"""The paged REST source pages until an empty array, retries failures, and records every response."""

from __future__ import annotations

import json

import pytest
from requestlens.sources import rest


def _record(unique_key):
    return {"unique_key": unique_key, "complaint_type": "Dead Animal", "borough": "BROOKLYN"}


def test_date_windows_cover_the_range_without_overlap(spark):
    reader = rest.PagedApiReader({"date_from": "2024-01-01", "date_to": "2024-01-31", "partitions": "4"})
    parts = reader.partitions()
    assert parts[0].date_from == "2024-01-01" and parts[-1].date_to == "2024-01-31"
    assert all(a.date_to == b.date_from for a, b in zip(parts, parts[1:]))


def _answers(table):
    """A transport made up for the test: answers by offset, in turn, and the parameters it was sent."""
    sent = []

    def send(params):
        sent.append(params)
        return table[params["$offset"]].pop(0)

    return send, sent


PAGE, END = (200, "OK", '[{"unique_key":"1"}]'), (200, "OK", "[]")


def test_only_public_parameters_and_retries():
    send, sent = _answers({0: [(429, "Too Many Requests", ""), PAGE], 100: [END]})
    got = [r[:3] for r in rest.pages(send, "x = 1", 100, pause=0)]
    assert got == [(0, 1, 429), (0, 2, 200), (100, 1, 200)]
    assert all(set(p) == {"$where", "$order", "$limit", "$offset"} for p in sent)


def test_a_refused_request_raises():
    send, _ = _answers({0: [(403, "Forbidden", "")]})
    with pytest.raises(rest.ApiError, match="403 Forbidden"):
        list(rest.pages(send, "", 50, pause=0))


def test_a_broken_page_is_passed_over_but_an_outage_raises():
    down = [(500, "Internal Server Error", "")] * 2
    send, _ = _answers({0: list(down), 50: [PAGE], 100: [END]})
    assert [r[2] for r in rest.pages(send, "", 50, attempts=2, pause=0)] == [500, 500, 200, 200]
    send, _ = _answers({0: list(down), 50: list(down), 100: list(down)})
    with pytest.raises(rest.ApiError, match="3 pages in a row"):
        list(rest.pages(send, "", 50, attempts=2, pause=0))


def test_a_task_loads_only_its_own_part_of_a_recording(spark, scratch_dir):
    """Responses made up for the test: two partitions, and one request that was recorded twice."""
    rows = [(3, 1, "a", 0, 1, 200, "OK", "late"), (1, 1, "a", 0, 1, 200, "OK", "first"), (2, 1, "b", 0, 1, 200, "OK", "other"), (4, 2, "a", 0, 1, 200, "OK", "next run")]
    names = "page_id long, extract_id long, key_from string, page_offset int, attempt int, status_code int, reason string, body string"
    responses = spark.createDataFrame(rows, names)
    rest.write_recording(responses, f"{scratch_dir}/recording")
    responses.write.parquet(f"{scratch_dir}/plain")
    for folder in ("recording", "plain"):
        answers = rest._answers(f"{scratch_dir}/{folder}", 1, "a")
        assert {request: row["body"] for request, row in answers.items()} == {(0, 1): "first"}
