"""Read service requests from a paged JSON REST API as a Spark data source.

`spark.read.format("paged_requests_api")` splits the request space into
partitions, either unique_key ranges (`key_ranges`) or creation-date
windows (`date_from`, `date_to`, `partitions`), and each executor task
pages through its partition with `$limit` / `$offset`, ordered by
unique_key, until the source returns an empty array. A 429 or 5xx response
is retried up to `max_attempts` times. Every response, failed or not,
becomes one output row shaped like the `api_pages` table, so the landing
job decides what to keep and what to quarantine.

The transport is pluggable: `http` (urllib, the default) sends GET
requests to `endpoint`, with an optional `app_token` header; `recorded`
answers from a table of earlier responses (`recording`, a Parquet path with
the api_pages columns), which replays an extract exactly.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from requestlens.operators.relational import earliest_per_key
from requestlens.schemas import PAGE_SCHEMA

RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


@dataclass(frozen=True)
class Slice(InputPartition):
    index: int
    key_from: str | None
    key_to: str | None
    date_from: str | None
    date_to: str | None


def _where(s: Slice, base: str | None) -> str:
    parts = [f"({base})"] if base else []
    if s.key_from is not None:
        parts.append(f"unique_key >= '{s.key_from}' AND unique_key <= '{s.key_to}'")
    if s.date_from is not None:
        parts.append(f"created_date >= '{s.date_from}' AND created_date < '{s.date_to}'")
    return " AND ".join(parts)


def http_transport(endpoint: str, token: str | None, timeout: float):
    def send(params: dict) -> tuple[int, str, str]:
        url = endpoint + "?" + urllib.parse.urlencode(params)
        request = urllib.request.Request(url, headers={"X-App-Token": token} if token else {})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.reason, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, str(err.reason), err.read().decode("utf-8", "replace")

    return send


REQUEST = ("extract_id", "key_from", "page_offset", "attempt")


def write_recording(responses, path: str) -> None:
    """Write responses as a recording in which each partition of an extract lies together.

    Of responses to the same request, the one with the smallest page_id counts.
    Rows are sorted by request, in small row groups, so that a task reads little more than its own.
    """
    answers = earliest_per_key(responses.select("page_id", *REQUEST, "status_code", "reason", "body"), REQUEST, ["page_id"])
    answers = answers.repartitionByRange(*REQUEST).sortWithinPartitions(*REQUEST)
    answers.write.option("parquet.block.size", 16 << 20).parquet(path)


def _answers(path: str, extract_id: int, key_from: str | None) -> dict:
    """The recorded responses of one partition by (page_offset, attempt)."""
    import pyarrow.dataset as ds

    answers: dict = {}
    if key_from is None:
        return answers
    ours = (ds.field("extract_id") == extract_id) & (ds.field("key_from") == key_from)
    columns = ["page_id", "page_offset", "attempt", "status_code", "reason", "body"]
    recorded = ds.dataset(path.removeprefix("file:"), format="parquet")
    for batch in recorded.to_batches(columns=columns, filter=ours, batch_size=1024, batch_readahead=1, fragment_readahead=1):
        for row in batch.to_pylist():
            request = row["page_offset"], row["attempt"]
            if request not in answers or row["page_id"] < answers[request]["page_id"]:
                answers[request] = row
    return answers


class ApiError(RuntimeError):
    """The API refused a request, or failed again and again."""


def recorded_transport(path: str, extract_id: int, key_from: str | None):
    """Answer requests from recorded responses; None where there is no such response."""
    attempts: dict[int, int] = {}
    answers = _answers(path, extract_id, key_from)

    def send(params: dict) -> tuple[int, str, str] | None:
        offset = int(params["$offset"])
        attempts[offset] = attempts.get(offset, 0) + 1
        row = answers.get((offset, attempts[offset]))
        if row is None:
            return None
        return int(row["status_code"]), str(row["reason"]), str(row["body"])

    return send


def pages(send, where: str, limit: int, attempts: int = 3, pause: float = 1.0, failures: int = 3) -> Iterator[tuple]:
    """(offset, attempt, status, reason, body) of every response until an empty page.

    Rate limits, server errors and broken bodies are tried again after a
    pause that grows. A page that stays broken is passed over, as its
    responses tell; `failures` such pages in a row, or any other error
    status, raise ApiError.
    """
    offset = broken = 0
    while True:
        good = False
        for attempt in range(1, attempts + 1):
            if attempt > 1:
                time.sleep(pause * 2 ** (attempt - 2))
            answer = send({"$where": where, "$order": "unique_key", "$limit": limit, "$offset": offset})
            if answer is None:
                if attempt == 1:
                    return
                break
            status, reason, body = answer
            yield offset, attempt, status, reason, body
            if status == 200:
                try:
                    if json.loads(body) == []:
                        return
                    good = True
                    break
                except ValueError:
                    continue
            if status not in RETRY_STATUSES:
                raise ApiError(f"{status} {reason} at offset {offset}")
        broken = 0 if good else broken + 1
        if broken >= failures:
            raise ApiError(f"{broken} pages in a row failed, the last at offset {offset}: {status} {reason}")
        offset += limit


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[Slice]:
        o = self.options
        if o.get("key_ranges"):
            ranges = [r.split(":") for r in o["key_ranges"].split(",")]
            return [Slice(i, a, b, None, None) for i, (a, b) in enumerate(ranges)]
        start = dt.date.fromisoformat(o["date_from"])
        end = dt.date.fromisoformat(o["date_to"])
        n = max(1, int(o.get("partitions", "8")))
        step = max(1, -(-(end - start).days // n))
        cuts = [start + dt.timedelta(days=step * i) for i in range(n)] + [end]
        return [
            Slice(i, None, None, cuts[i].isoformat(), min(cuts[i + 1], end).isoformat())
            for i in range(n)
            if cuts[i] < end
        ]

    def _transport(self, key_from: str | None):
        o = self.options
        if o.get("transport", "http") == "recorded":
            return recorded_transport(o["recording"], int(o.get("extract_id", "0")), key_from)
        return http_transport(o["endpoint"], o.get("app_token"), float(o.get("timeout", "60")))

    def read(self, partition: Slice) -> Iterator[tuple]:
        o = self.options
        limit = int(o.get("page_limit", "50"))
        extract_id = int(o.get("extract_id", "0"))
        pause = o.get("backoff_seconds", "0" if o.get("transport") == "recorded" else "1")
        responses = pages(
            self._transport(partition.key_from), _where(partition, o.get("where")), limit, int(o.get("max_attempts", "3")), float(pause)
        )
        # Unique across extracts: 2^15 partitions of 2^24 responses each.
        first_id = (extract_id << 39) + (partition.index << 24)
        for sequence, (offset, attempt, status, reason, body) in enumerate(responses):
            now = dt.datetime.now(dt.timezone.utc)
            yield (first_id + sequence, extract_id, now, partition.key_from, partition.key_to, offset, limit,
                   attempt, status, reason, body)


class PagedApiDataSource(DataSource):
    """Paged JSON REST source of service requests; one row per HTTP response."""

    @classmethod
    def name(cls) -> str:
        return "paged_requests_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(dict(self.options))


def register(spark) -> None:
    """Make the source available to `spark.read.format("paged_requests_api")`.

    The module is shipped to executors by value, so workers need not have
    this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiDataSource)


def read_api(spark, **options):
    """A DataFrame of API responses for one extract; see the module for the options."""
    register(spark)
    return spark.read.format(PagedApiDataSource.name()).options(**{k: str(v) for k, v in options.items()}).load()
