"""Named jobs over a data folder: each takes (spark, tables_dir) and returns a DataFrame.

A data folder holds `service_requests.parquet`, `api_pages.parquet` and
`extract_runs.parquet`. Each job reads what it needs, builds its plan with
default parameters and returns it lazily; jobs that land, publish or stream
write under a fresh folder inside the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators.materialize import materialize
from requestlens.plans import analyses as A
from requestlens.plans import history as H
from requestlens.plans import incremental as I
from requestlens.plans import landing as L
from requestlens.plans import learning as ML
from requestlens.plans import load as LO
from requestlens.plans import merge as G
from requestlens.plans import model as M
from requestlens.plans import patterns as PT
from requestlens.plans import places as PL
from requestlens.plans import publish as P
from requestlens.plans import quality as Q
from requestlens.plans import reports as R
from requestlens.plans import sketches as K
from requestlens.plans import snapshot as S
from requestlens.plans import versions as V
from requestlens.sources import rest
from requestlens.sources.tables import read_history, read_pages, read_runs
from requestlens.workspace import new_run_dir


def _star(spark: SparkSession, tables_dir: str) -> M.StarSchema:
    return M.build_star(read_history(spark, tables_dir))


# --- snapshot and model -----------------------------------------------------


def current_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.current_requests(read_history(spark, tables_dir))


def snapshot_as_of(spark: SparkSession, tables_dir: str, extract_id: int = 1) -> DataFrame:
    return S.snapshot_as_of(read_history(spark, tables_dir), extract_id)


def filter_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.filter_scope(S.current_requests(read_history(spark, tables_dir)))


def clean_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.clean_requests(read_history(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_date


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_location


def fact_service_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).fact


def analysis_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).view


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).rejected


# --- analyses ---------------------------------------------------------------


def hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hotspots(_star(spark, tables_dir).view)


def seasonal_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return A.seasonal_sites(star.view, star.dim_date)


def hotspot_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hotspot_breakdown(_star(spark, tables_dir).view)


def seasonal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return A.seasonal_trend(star.view, star.dim_date)


def seasonal_trend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return A.seasonal_trend_change(A.seasonal_trend(star.view, star.dim_date))


def resolution_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.resolution_mix(_star(spark, tables_dir).view)


def action_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.action_rate(_star(spark, tables_dir).view)


def top_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_sites(A.hotspots(_star(spark, tables_dir).view))


def hotspot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hotspot_totals(A.hotspot_breakdown(_star(spark, tables_dir).view))


def unactioned_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unactioned_types(A.action_rate(_star(spark, tables_dir).view))


def hotspot_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hotspot_requests(_star(spark, tables_dir).view)


def season_site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.season_site_history(_star(spark, tables_dir).view)


def hotspot_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hotspot_persistence(A.season_site_history(_star(spark, tables_dir).view))


def season_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.season_share(_star(spark, tables_dir).view)


def season_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.season_daily_counts(_star(spark, tables_dir).view)


def busiest_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.busiest_addresses(_star(spark, tables_dir).view)


def burst_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.burst_weeks(_star(spark, tables_dir).view)


# --- quality and publication ------------------------------------------------


def check_min_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_min_year(_star(spark, tables_dir).dim_date)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_accepted_values(_star(spark, tables_dir).fact)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique(read_history(spark, tables_dir), extract_id=1)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return Q.quality_report(star.dim_date, star.fact)


def gated_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish into a fresh folder; a failed gate returns the report instead of raising."""
    target = new_run_dir(spark, "published")
    return P.gated_publish(read_history(spark, tables_dir), target, raise_on_failure=False)


def publish_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all but faulty requests into a fresh folder; return the fact."""
    star = P.publish_with_quarantine(read_history(spark, tables_dir), new_run_dir(spark, "published"), raise_on_failure=False)
    return star.fact


def publish_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a maintained star of the history, apply the landed extracts one by one, and return its fact.

    A failed check keeps the published tables as they are; the maintained
    star, which is returned, moves on.
    """
    pages = read_pages(spark, tables_dir)
    landed = materialize(L.landed_as_history(L.land_pages(pages), pages), "landed_records")
    publisher = I.IncrementalPublisher(spark, new_run_dir(spark, "published"))
    last = publisher.apply(read_history(spark, tables_dir), raise_on_failure=False)
    for row in landed.select("extract_id").distinct().orderBy("extract_id").collect():
        last = publisher.apply(landed.where(F.col("extract_id") == row["extract_id"]), raise_on_failure=False)
    return last.table("fact_service_request")


def load_from_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole load into a fresh folder, from recorded responses to the star read back."""
    target = new_run_dir(spark, "load")
    loaded = LO.load_from_source(read_pages(spark, tables_dir), target, read_history(spark, tables_dir), raise_on_failure=False)
    return loaded.requests


# --- reports on the snapshot and the model ----------------------------------


def _scope_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.filter_scope(S.current_requests(read_history(spark, tables_dir)))


def closed_before_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.closed_before_created(S.current_requests(read_history(spark, tables_dir)))


def malformed_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.malformed_values_report(read_history(spark, tables_dir))


def address_zip_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return R.address_zip_conflicts(star.clean, star.dim_location)


def shared_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.shared_coordinates(_star(spark, tables_dir).dim_location)


def scope_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.scope_exclusions(S.current_requests(read_history(spark, tables_dir)))


def long_text_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.long_text_loss(S.current_requests(read_history(spark, tables_dir)))


def open_request_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.open_request_aging(_star(spark, tables_dir).clean)


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_spellings(S.current_requests(read_history(spark, tables_dir)))


def category_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return R.category_month_counts(star.fact, star.dim_date)


def resolution_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolution_time_stats(_star(spark, tables_dir).fact)


def open_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.open_backlog_daily(_star(spark, tables_dir).fact)


def channel_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.channel_mix_by_year(_scope_snapshot(spark, tables_dir))


def borough_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.borough_category_rollup(S.current_requests(read_history(spark, tables_dir)))


def descriptor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.descriptor_share(_star(spark, tables_dir).fact)


def action_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return R.action_rate_by_year(star.view, star.dim_date)


# --- the landed history -----------------------------------------------------


def request_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.request_history(read_history(spark, tables_dir))


def extract_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.extract_run_summary(read_history(spark, tables_dir), read_runs(spark, tables_dir))


def extract_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.extract_gaps(read_history(spark, tables_dir), read_runs(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.late_arrivals(read_history(spark, tables_dir), read_runs(spark, tables_dir))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.duplicate_rows_report(read_history(spark, tables_dir))


def request_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.request_versions(read_history(spark, tables_dir))


def fact_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.fact_change_feed(read_history(spark, tables_dir))


# --- landing API pages ------------------------------------------------------


def land_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the pages in a fresh folder and return the landed records."""
    return LO.land(read_pages(spark, tables_dir), new_run_dir(spark, "landing"))


def quarantined_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.quarantined_pages(read_pages(spark, tables_dir))


def page_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.page_field_coverage(L.land_pages(read_pages(spark, tables_dir)))


def limit_landing(spark: SparkSession, tables_dir: str, n: int = 1_000_000) -> DataFrame:
    """Every extract of the pages, capped at n records each."""
    return L.limit_landing(L.land_pages(read_pages(spark, tables_dir)), n=n)


def read_landed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the pages as JSON Lines in a fresh folder, then read the folder back.

    Lines that are no JSON objects are left out and logged as a count per extract.
    """
    folder = new_run_dir(spark, "landing")
    LO.land(read_pages(spark, tables_dir), folder)
    for row in L.corrupt_lines(spark, f"{folder}/{LO.RECORDS}").collect():  # one per run at most
        logging.getLogger(__name__).warning("extract %s: %s corrupt lines", row["extract_id"], row["corrupt_lines"])
    return L.read_landed_snapshot(spark, f"{folder}/{LO.RECORDS}")


def merge_new_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the history and the landed pages into a written current table; return it."""
    pages = read_pages(spark, tables_dir)
    landed = L.landed_as_history(L.land_pages(pages), pages)
    return G.merge_into(new_run_dir(spark, "current"), read_history(spark, tables_dir), landed)


# --- approximate answers and places -----------------------------------------


def approx_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return K.approx_distinct_addresses(star.view, star.dim_date)


def approx_resolution_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_resolution_quantiles(_star(spark, tables_dir).fact)


def approx_heavy_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_heavy_addresses(read_history(spark, tables_dir))


def site_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.site_clusters(M.scope_rows(read_history(spark, tables_dir)))


def address_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.address_groups(M.scope_rows(read_history(spark, tables_dir)))


# --- learned models ---------------------------------------------------------


def resolution_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return ML.resolution_time_model(star.fact, star.dim_location)


def action_likelihood_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.action_likelihood_model(_star(spark, tables_dir).view)


def season_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.season_count_forecast(_star(spark, tables_dir).view)


# --- the paged REST source --------------------------------------------------


def fetch_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull every extract again through the paged source, replaying the recorded responses.

    The key ranges of each run come from its recorded pages (one row per
    run reaches the driver); each range is one partition, paged on an
    executor with retries, and every response is returned as a page row.
    """
    responses = read_pages(spark, tables_dir)
    recording = new_run_dir(spark, "recording")
    rest.write_recording(responses, recording)
    runs = (
        responses
        .groupBy("extract_id")
        .agg(
            F.array_sort(F.collect_set(F.concat_ws(":", "key_from", "key_to"))).alias("ranges"),
            F.max("page_limit").alias("page_limit"),
        )
        .orderBy("extract_id")
        .collect()
    )
    frames = [
        rest.read_api(
            spark,
            transport="recorded",
            recording=recording,
            extract_id=r["extract_id"],
            key_ranges=",".join(r["ranges"]),
            page_limit=r["page_limit"],
        )
        for r in runs
    ]
    if not frames:
        return spark.createDataFrame([], responses.schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- further jobs -----------------------------------------------------------


def cluster_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.cluster_hotspots(M.scope_rows(read_history(spark, tables_dir)))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.status_transitions(read_history(spark, tables_dir))


# --- patterns in time and place ----------------------------------------------


def address_normalization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return PT.address_normalization_report(star.clean, star.dim_location)


def hotspot_season_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.hotspot_season_lift(_star(spark, tables_dir).view)


def request_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.request_incidents(_star(spark, tables_dir).view)


def recurrence_after_closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.recurrence_after_closing(_star(spark, tables_dir).view)


def complaint_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.complaint_seasons(_star(spark, tables_dir).view)
