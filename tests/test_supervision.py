"""Tests for cancelled and failed runs. All failures are simulated."""

import logging
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from leadmill.operators.harvest import HarvestOptions
from leadmill.operators.jobs import validate_jobs
from leadmill.operators.progress import END_EVENTS, build_run_history, tail_log
from leadmill.plans import harvest
from leadmill.plans.supervision import request_stop, supervise
from leadmill.sources.inputs import read_captures, read_table
from leadmill.sources.store import LeadStore
from tests.support import create_df, rows


@pytest.fixture
def captures(spark, awkward_dir):
    return read_captures(spark, awkward_dir)


@pytest.fixture
def jobs(spark, awkward_dir):
    return read_table(spark, awkward_dir, "scrape_jobs").where("job_id <= 3")


def get_end_events(store):
    return rows(
        store.run_events.read().where(F.col("event_type").isin(*END_EVENTS)),
        "run_id",
        "event_type",
    )


def test_cancelled_and_failed_runs_are_isolated_and_resumable(
    spark, jobs, captures, store, monkeypatch
):
    request_stop(jobs.where("job_id = 2"), store)
    original_replace_runs = store.replace_runs

    def request_stop_and_replace_runs(*args, **kwargs):
        request_stop(jobs.where("job_id = 1"), LeadStore(spark, store.root))
        return original_replace_runs(*args, **kwargs)

    failures_df = create_df(
        spark,
        "job_id BIGINT, last_city INT, error STRING",
        [dict(job_id=3, last_city=0, error="lost")],
    )
    with monkeypatch.context() as patch:
        patch.setattr(store, "replace_runs", request_stop_and_replace_runs)
        result = supervise(jobs, captures, store, HarvestOptions(waves=2), failures_df)
    assert get_end_events(store) == [
        (1, "run_cancelled"),
        (2, "run_done"),
        (3, "run_error"),
    ]
    report_rows = rows(
        result.report,
        "job_id",
        "status",
        "error",
        "cities_completed",
        "progress_pct",
        "stored_leads",
    )
    assert report_rows == [
        (1, "completed", None, 2, 50, 3),
        (2, "completed", None, 2, 100, 1),
        (3, "error", "lost", 0, 0, 0),
    ]
    last_lines = rows(tail_log(store.run_events.read().where("run_id != 2"), 1), "line")
    assert last_lines == ["Error: lost", "Scrape was cancelled by user"]
    assert rows(store.ledger.read().where("job_id = 1"), "city") == [
        None,
        "Alton",
        "Bel Air",
    ]
    assert result.cleaning.has_input

    harvest.resume(jobs, captures, store, HarvestOptions(write_events=True))
    assert get_end_events(store) == [(job_id, "run_done") for job_id in (1, 2, 3)]


def test_failed_harvest_reports_error_and_skips_scoring(jobs, captures, store, caplog):
    invalid_captures = replace(
        captures, search_pages=captures.search_pages.drop("html")
    )
    with caplog.at_level(logging.CRITICAL):
        result = supervise(jobs, invalid_captures, store)
    assert get_end_events(store) == [(job_id, "run_error") for job_id in (1, 2, 3)]
    assert set(
        rows(build_run_history(store.run_events.read(), validate_jobs(jobs)), "status")
    ) == {"error"}
    assert all("html" in message for message in rows(result.report, "error"))
    assert result.error and result.cleaning is None
    assert rows(harvest.get_open_jobs(store), "job_id") == [1, 2, 3]
