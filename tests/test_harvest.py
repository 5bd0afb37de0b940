"""Test the tables written by the harvest and history jobs, including after reruns and interruptions."""

import logging
from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql import functions as F

from leadmill.core import keyed
from leadmill.operators.harvest import HarvestOptions, harvest_leads
from leadmill.operators.jobs import (
    JobRequest,
    create_job_table,
    get_valid_jobs,
    validate_jobs,
)
from leadmill.operators.progress import build_run_history, tail_log
from leadmill.operators.runs import lead_changes
from leadmill.plans import cleaning, harvest, history
from leadmill.plans.cleaning import clean_and_score, clean_history
from leadmill.plans.delivery import publish_changes
from leadmill.plans.harvest import ExitCode
from leadmill.plans.waves import quarantine_pages
from leadmill.sources.inputs import read_captures, read_table
from leadmill.sources.store import ARRIVAL_ORDER, LeadStore
from leadmill.sources.tables import ParquetTable
from leadmill.sources.web import Webhook
from leadmill.streaming.feeds import read_folder_stream
from leadmill.streaming.monitors import RunProgressJob
from tests.awkward import (
    GYM_RUN,
    feed,
    lead,
    listing,
    listing_page,
    add_sequential_ids,
    search_page,
)
from tests.support import create_df, rows

ODD_NAME = "Café &lt; ★–🏠&nosuch;"
WAVE_OPTIONS = HarvestOptions(waves=2, write_events=True)


@pytest.fixture(scope="module")
def captures(spark, awkward_dir):
    return read_captures(spark, awkward_dir)


@pytest.fixture(scope="module")
def jobs(spark, awkward_dir):
    return read_table(spark, awkward_dir, "scrape_jobs")


def load(spark, store, *leads):
    history.import_history(
        create_df(spark, "raw_leads", add_sequential_ids("seq", leads)), store
    )


def names(store, run_label):
    return rows(
        store.raw_leads.read().where(F.col("spin").eqNullSafe(run_label)),
        "business_name",
    )


def get_finished_cities(store):
    return rows(store.ledger.read().where("city IS NOT NULL"), "job_id", "city")


def test_harvest_rerun_replaces_only_its_own_runs(spark, jobs, captures, store):
    load(
        spark,
        store,
        lead("Other Run"),
        lead("No Run", None),
        lead("Left Over", GYM_RUN),
    )
    harvest.harvest(jobs, captures, store)
    assert names(store, GYM_RUN) == ["", ODD_NAME, "Iron Gym", "Only - Title"]
    assert rows(harvest.get_open_jobs(store), "job_id", "pending_cities") == [
        (1, 1),
        (2, 1),
        (3, 5),
        (4, 1),
        (9, 1),
    ]
    expected_cities = [
        (1, "Alton"),
        (1, "Bel Air"),
        (1, "Dunmore"),
        (2, "Alton"),
        (3, "One Cell"),
    ]
    assert get_finished_cities(store) == expected_cities

    captures_without_listings = replace(
        captures, listing_pages=captures.listing_pages.limit(0)
    )
    harvest.harvest(jobs.where("job_id != 3"), captures_without_listings, store)
    assert rows(store.raw_leads.read(), "business_name") == [
        "Iron Gym",
        "No Run",
        "Other Run",
    ]
    assert get_finished_cities(store) == expected_cities
    assert rows(store.table("refused_jobs").read(), "job_id") == [5, 6, 7, 8]
    quarantined_df = store.table("quarantined_pages").read()
    assert rows(quarantined_df, "page_id", F.length("html")) == [(3, None), (5, 60)]
    all_quarantined_df = quarantine_pages(captures.search_pages, store)
    assert rows(all_quarantined_df, "page_id", F.length("html")) == [
        (3, None),
        (5, 60),
        (9, 0),
    ]


def test_restarting_interrupted_resume_does_not_lose_or_duplicate_rows(
    spark, jobs, captures, store, monkeypatch
):
    load(spark, store, lead("Other Run"), lead("Iron Gym", GYM_RUN, phone="stored"))
    ledger_rows = [dict(job_id=1, city="Alton "), dict(job_id=98, city="X")]
    history.import_ledger(create_df(spark, "city_ledger", ledger_rows), store)

    def fail_upsert(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.ledger, "upsert", fail_upsert)
        harvest.resume(jobs, captures, store)
    harvest.resume(jobs, captures, store)
    expected = [(ODD_NAME, "555 0101"), ("Iron Gym", "stored"), ("Other Run", None)]
    assert rows(store.raw_leads.read(), "business_name", "phone") == expected
    assert get_finished_cities(store) == [
        (1, "Alton"),
        (1, "Bel Air"),
        (1, "Dunmore"),
        (98, "X"),
    ]

    recaptured_df = create_df(
        spark,
        "search_pages",
        [search_page(1, "gym", "São Rio", feed("title")) | {"page_id": 50}],
    )
    resumed_df = harvest.resume(
        jobs, replace(captures, search_pages=recaptured_df), store
    )
    assert rows(resumed_df.where("origin = 'new'"), "business_name") == ["Only - Title"]
    assert names(store, GYM_RUN) == [ODD_NAME, "Iron Gym", "Only - Title"]
    assert rows(store.ledger.read(), "job_id") == [98]


def test_resume_without_read_back_reads_runs_once_and_preserves_rows_with_nulls(
    spark, jobs, captures, store, monkeypatch
):
    load(
        spark,
        store,
        lead("No Run", None),
        lead(None, GYM_RUN),
        lead("Iron Gym", GYM_RUN, phone="stored"),
    )
    ledger_rows = [dict(job_id=1, city="Alton "), dict(job_id=1, city=None)]
    history.import_ledger(create_df(spark, "city_ledger", ledger_rows * 2), store)
    original_read_runs = store.raw_leads.read_runs
    read_calls = []
    monkeypatch.setattr(
        store.raw_leads,
        "read_runs",
        lambda entries: read_calls.append(entries) or original_read_runs(entries),
    )
    assert harvest.resume(jobs, captures, store, read_back=False) is None
    assert len(read_calls) == 1
    expected = [
        (None, None),
        (ODD_NAME, "555 0101"),
        ("Iron Gym", "stored"),
        ("No Run", None),
    ]
    assert rows(store.raw_leads.read(), "business_name", "phone") == expected
    assert get_finished_cities(store) == [(1, "Alton"), (1, "Bel Air"), (1, "Dunmore")]
    assert sum(rows(store.raw_leads.manifest(), "leads")) == 4


@pytest.fixture(scope="module")
def unbroken(spark, jobs, captures):
    store = LeadStore.in_scratch(spark)
    load(spark, store, lead("Other Run"), lead("Left Over", GYM_RUN))
    harvest.harvest(jobs, captures, store, WAVE_OPTIONS)
    return store


@pytest.mark.parametrize(
    ("table", "writes"), [("raw_leads", 0), ("raw_leads", 1), ("ledger", 2)]
)
def test_resume_after_crash_matches_uninterrupted_harvest(
    spark, jobs, captures, store, unbroken, monkeypatch, table, writes
):
    load(spark, store, lead("Other Run"), lead("Left Over", GYM_RUN))
    original_upsert = getattr(store, table).upsert
    call_counter = count()

    def upsert_or_fail(*args, **kwargs):
        if next(call_counter) == writes:
            raise InterruptedError
        return original_upsert(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(getattr(store, table), "upsert", upsert_or_fail)
        harvest.harvest(jobs, captures, store, WAVE_OPTIONS)
    harvest.resume(jobs.limit(0), captures, store, replace(WAVE_OPTIONS, waves=1))
    assert rows(store.raw_leads.read()) == rows(unbroken.raw_leads.read())
    assert rows(store.ledger.read().drop("origin")) == rows(
        unbroken.ledger.read().drop("origin")
    )
    event_columns = (
        "run_id",
        "event_seq",
        "event_type",
        "city",
        "business_index",
        "city_leads_count",
    )
    assert rows(store.run_events.read(), *event_columns) == rows(
        unbroken.run_events.read(), *event_columns
    )


def test_harvest_events_appear_in_progress_views_without_duplicates_on_rerun(
    spark, jobs, captures, store, tmp_path
):
    options = HarvestOptions(write_events=True)
    event_counts = []
    for _ in range(2):
        harvest.harvest(jobs.where("job_id = 2"), captures, store, options)
        event_counts.append(store.run_events.read().count())
    assert event_counts == [11, 11]
    events_df = store.run_events.read()
    assert rows(
        build_run_history(events_df, validate_jobs(jobs)),
        "run_id",
        "status",
        "run_leads",
    ) == [(2, "completed", 2)]
    assert rows(tail_log(events_df, 1), "line") == ["Scraping complete! Total leads: 2"]
    stream_df = read_folder_stream(
        spark, f"{store.run_events.path}/batch-*", "run_events"
    )
    assert rows(
        RunProgressJob(spark, str(tmp_path / "live")).catch_up(stream_df),
        "run_id",
        "progress_pct",
    ) == [(2, 100)]


def test_ad_hoc_job_is_harvested_and_scored_but_not_delivered_without_webhook(
    captures, store
):
    options = HarvestOptions(share_searches=True)
    outcome = harvest.harvest_and_score(
        JobRequest("gym", "velmora", 1), captures, store, options
    )
    assert (outcome.status, outcome.receipts) == (ExitCode.SUCCESS, None)
    assert rows(store.scored_leads.read(), "id", "business_name") == [
        (0, "Iron Gym"),
        (1, "Only - Title"),
    ]
    assert rows(store.table("payloads").read(), "total_leads") == [2]
    assert not store.table("receipts").exists()
    assert store.ledger.read().isEmpty()


def test_history_is_scored_even_if_harvest_fails(spark, jobs, captures, store, caplog):
    invalid_captures = replace(
        captures, search_pages=captures.search_pages.drop("html")
    )
    with caplog.at_level(logging.CRITICAL):
        assert (
            harvest.harvest_and_score(jobs, invalid_captures, store).status
            == ExitCode.NO_LEADS
        )
        load(spark, store, lead("Left Over", GYM_RUN))
        webhook = Webhook("https://hooks.test/", sender=lambda *request: 200)
        outcome = harvest.harvest_and_score(
            jobs, invalid_captures, store, webhook=webhook
        )
    assert outcome.status == ExitCode.ERROR
    assert rows(store.scored_leads.read(), "business_name") == ["Left Over"]
    assert rows(outcome.receipts, "outcome") == ["delivered"]


def test_batch_accepts_request_list_and_reports_every_job(captures, store):
    requests = [("gym", "velmora", 1), ("", "velmora"), ("spa", "atlantis")]
    outcome = harvest.run_batch(
        requests, captures, None, store, HarvestOptions(share_searches=True)
    )
    assert rows(outcome.report, "business_type", "leads", "error") == [
        ("", 0, "Business type is required"),
        ("gym", 2, None),
        ("spa", 0, None),
    ]
    for table in (store.raw_leads, store.scored_leads):
        assert rows(table.read(), "business_name", "country") == [
            ("Iron Gym", "velmora"),
            ("Only - Title", "velmora"),
        ]

    harvest.run_batch(
        [("gym", "velmora", 2)],
        captures,
        store.lead_list(),
        store,
        HarvestOptions(share_searches=True),
    )
    was_saved = F.col("load_no") < 0
    expected = [(ODD_NAME, False), ("Iron Gym", True), ("Only - Title", True)]
    assert rows(store.scored_leads.read(), "business_name", was_saved) == expected


def test_cleaning_after_batch_preserves_saved_leads(
    spark, awkward_dir, jobs, captures, store
):
    saved_df = read_table(spark, awkward_dir, "saved_leads")
    rows_after_batch = rows(
        harvest.run_batch(jobs, captures, saved_df, store).cleaning.leads
    )
    assert rows(clean_history(store).leads) == rows_after_batch
    assert len(rows(publish_changes(store), "change")) == len(rows_after_batch)
    clean_history(store)
    for _ in range(2):
        assert publish_changes(store).isEmpty()
    assert store.lead_changes.latest() == 2


def test_harvest_batch_and_resume_preserve_business_names_in_any_order(
    spark, jobs, captures, store
):
    load(spark, store, lead("Other Run"), lead("No Run", None))
    commands = {
        "h": lambda: harvest.harvest(jobs, captures, store),
        "b": lambda: harvest.run_batch(
            jobs, captures, clean_history(store) and store.lead_list(), store
        ),
        "r": lambda: harvest.resume(jobs, captures, store),
    }
    current_rows = set()
    # This sequence contains all six permutations of the three commands as substrings.
    for command in "hbrhbhrbh":
        commands[command]()
        previous_rows, current_rows = current_rows, set(
            rows(store.raw_leads.read(), "business_name", "spin", "load_no")
        )
        assert {name for name, *_ in current_rows} == {
            "",
            ODD_NAME,
            "Iron Gym",
            "Only - Title",
            "Other Run",
            "No Run",
        }
        assert command != "r" or previous_rows <= current_rows


def test_incremental_cleaning_and_changes_read_only_replaced_runs(
    spark, store, monkeypatch
):
    load(
        spark,
        store,
        lead("A", "R1"),
        lead("B", "R2", phone="1"),
        lead("C", "R3"),
        lead("N", None),
    )
    load(spark, store, lead("Rival", " R2 ", phone="1"))
    assert rows(clean_history(store).leads, "business_name") == ["A", "B", "C", "N"]
    cleared_runs_df = create_df(spark, "spin STRING", [{"spin": "R3"}])
    store.replace_runs(
        create_df(spark, "raw_leads", [lead("B", "R2", seq=1)]), clear=cleared_runs_df
    )
    expected_manifest = [(None, 0, 1), (" R2 ", 1, 1), ("R1", 0, 1), ("R2", 2, 1)]
    assert (
        rows(store.raw_leads.manifest(), "spin", "owner", "leads") == expected_manifest
    )

    original_clean = cleaning.clean_leads
    input_files = []
    with monkeypatch.context() as patch:
        patch.setattr(
            cleaning,
            "clean_leads",
            lambda df, *args: input_files.extend(df.inputFiles())
            or original_clean(df, *args),
        )
        incremental_df = clean_history(store).leads
    assert input_files and not any("batch-00000000" in file for file in input_files)
    full_refresh = clean_and_score(
        store.raw_leads.read(), LeadStore.in_scratch(spark), ARRIVAL_ORDER
    )
    assert rows(incremental_df) == rows(full_refresh.leads)
    expected_changes = [("added", "Rival"), ("changed", "B"), ("removed", "C")]
    assert (
        rows(publish_changes(store, since=0), "change", "business_name")
        == expected_changes
    )


def test_cleaning_reads_row_count_and_hot_keys_from_manifest(spark, store, monkeypatch):
    original_hot_keys = keyed.hot_keys
    original_summary = cleaning.cleaning_summary
    input_files = []

    def track_input_files(func):
        return lambda df, *args: input_files.extend(df.inputFiles()) or func(df, *args)

    monkeypatch.setattr(keyed, "hot_keys", track_input_files(original_hot_keys))
    monkeypatch.setattr(
        cleaning, "cleaning_summary", track_input_files(original_summary)
    )
    load(spark, store, lead("A", "R1"), lead("B", "R2"), lead("C", "R2"))
    assert clean_history(store).summary.original_leads == 3
    load(spark, store, lead("D", "R2"))
    assert clean_history(store).summary.original_leads == 2
    assert input_files and not any("/raw_leads/batch-" in file for file in input_files)


def test_summary_accounts_for_null_labels_duplicate_rows_and_cleared_runs(spark, store):
    def replace_and_clean(leads, *cleared_labels):
        cleared_runs_df = create_df(
            spark, "spin STRING", [{"spin": label} for label in cleared_labels]
        )
        store.replace_runs(create_df(spark, "raw_leads", leads), clear=cleared_runs_df)
        return tuple(clean_history(store).summary)[:3]

    initial_leads = add_sequential_ids(
        "seq", [lead("A", None), lead("A", ""), lead(None, "R1"), lead("B", " R1 ")]
    )
    assert replace_and_clean(initial_leads * 2, "Never Stored") == ("ok", 8, 2)
    assert replace_and_clean([lead("C", None, seq=9)], "R1") == ("ok", 5, 3)
    assert replace_and_clean([], None, "", " R1 ") == ("no_leads", 0, 0)
    assert rows(store.scored_leads.read(), "business_name") == ["A", "B", "C"]


def test_changes_across_versions_are_computed_from_change_logs_only(
    spark, store, monkeypatch
):
    load(
        spark,
        store,
        lead("Elsewhere", "R1"),
        lead("Back", "R2"),
        lead("Gone", "R2"),
        lead("Moved", "R2"),
    )
    initial_df = clean_history(store).leads
    load(
        spark,
        store,
        lead("Passing", "R2"),
        lead("Gone", "R2"),
        lead("Moved", "R2", phone="1"),
    )
    clean_history(store)
    load(
        spark,
        store,
        lead("Back", "R2"),
        lead("Moved", "R2", phone="2"),
        lead("New", "R3"),
    )
    latest_df = clean_history(store).leads

    original_overwrite = ParquetTable.overwrite
    input_files = []
    monkeypatch.setattr(
        ParquetTable,
        "overwrite",
        lambda table, df: input_files.extend(df.inputFiles())
        or original_overwrite(table, df),
    )
    changes_df = publish_changes(store, since=0)
    assert input_files and all("/rescored_runs/" in file for file in input_files)
    assert rows(changes_df, "change", "business_name") == [
        ("added", "New"),
        ("changed", "Moved"),
        ("removed", "Gone"),
    ]
    assert rows(changes_df) == rows(lead_changes(initial_df, latest_df))

    store.scored_leads.overwrite(latest_df.where("business_name != 'Elsewhere'"))
    assert rows(publish_changes(store), "change", "business_name") == [
        ("removed", "Elsewhere")
    ]


def test_incremental_harvest_parses_only_new_pages(spark, jobs, captures, store):
    harvest.harvest(jobs, captures, store)
    tables = ("search_pages", "listing_pages", "site_pages")
    blanked_pages = {
        table: getattr(captures, table).withColumn("html", F.lit(""))
        for table in tables
    }
    late_listing_df = create_df(
        spark,
        "listing_pages",
        [listing_page("lost", listing("Found")) | {"page_id": 500}],
    )
    blanked_pages["listing_pages"] = blanked_pages["listing_pages"].unionByName(
        late_listing_df
    )
    previous_rows = rows(store.raw_leads.read().drop("load_no"))
    harvest.harvest(jobs, replace(captures, **blanked_pages), store)
    assert (
        rows(store.raw_leads.read().where("business_name != 'Found'").drop("load_no"))
        == previous_rows
    )
    assert "Found" in names(store, GYM_RUN)


def test_import_history_is_idempotent(spark, store):
    for _ in range(2):
        load(spark, store, lead("In A Run"), lead("No Run", None))
    assert rows(store.raw_leads.read(), "business_name") == ["In A Run", "No Run"]


def test_quick_mode_limits_links_per_search(spark, captures):
    jobs = get_valid_jobs(create_job_table(spark, [("gym", "velmora")], first_job_id=1))
    assert rows(
        harvest_leads(jobs, captures, HarvestOptions(links_per_search=1)),
        "business_name",
    ) == ["Iron Gym"]


def test_replace_runs_is_idempotent(spark, awkward_dir, jobs, store):
    load(spark, store, lead("Other Run"), lead("Left Over", GYM_RUN))
    snapshots = []
    for _ in range(2):
        history.replace_runs(
            read_table(spark, awkward_dir, "incoming_leads"), jobs, store
        )
        snapshots.append(rows(store.raw_leads.read().drop("load_no")))
    assert snapshots[0] == snapshots[1]
    assert names(store, GYM_RUN) == [None, " Iron Gym", "Iron Gym", "Shares A Phone"]
    assert names(store, "R1") == ["Other Run"]
    assert rows(store.table("quarantined_leads").read(), "seq") == [5, 6, 10]


def test_missing_run_label_column_defaults_to_legacy_run(spark, store, tmp_path):
    legacy_df = create_df(
        spark, "seq BIGINT, business_name STRING", [dict(seq=1, business_name="Old")]
    )
    history.import_history(legacy_df, store)
    assert names(store, "Legacy Run") == ["Old"]

    assert read_table(spark, str(tmp_path), "raw_leads").isEmpty()
    legacy_df.write.parquet(str(tmp_path / "raw_leads.parquet"))
    create_df(spark, "raw_leads", [dict(seq=2)]).write.mode("append").parquet(
        str(tmp_path / "raw_leads.parquet")
    )
    raw_df = read_table(spark, str(tmp_path), "raw_leads")
    assert rows(raw_df, "seq", "spin") == [(1, "Legacy Run"), (2, None)]
    assert rows(raw_df.where("spin = 'Legacy Run'"), "seq") == [1]


def test_record_finished_cities_is_idempotent(spark, awkward_dir, store):
    history.import_ledger(read_table(spark, awkward_dir, "city_ledger"), store)
    events_df = read_table(spark, awkward_dir, "run_events")
    expected = [
        (1, "Alton"),
        (1, "Bel Air"),
        (1, "bel air"),
        (4, "atlantis"),
        (98, "X"),
    ]
    for _ in range(2):
        assert (
            rows(history.record_finished_cities(events_df, store), "job_id", "city")
            == expected
        )
