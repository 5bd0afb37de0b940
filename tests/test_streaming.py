"""Tests for streaming jobs with late data, restarts and crashes. Restarts recreate the job from its directory."""

import random
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from leadmill.core import buckets, frames
from leadmill.core.scratch import materialize
from leadmill.operators.cleaning import clean_leads
from leadmill.sources import tables
from leadmill.streaming.background import BackgroundRuns
from leadmill.streaming.feeds import replay_table, read_folder_stream
from leadmill.streaming.harvest import HarvestJob, parse_capture_streams
from leadmill.streaming.leads import LeadIngestJob, RescoringJob
from leadmill.streaming.monitors import (
    LiveStatsJob,
    RunMonitorJob,
    RunProgressJob,
    SiteContactsJob,
)
from tests.awkward import (
    event,
    feed,
    job,
    lead,
    listing,
    listing_page,
    add_sequential_ids,
    search_page,
    site_page,
)
from tests.support import NOON, create_df, rows, count_scanned_rows, write_file


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes records to a table's input directory and returns a stream over it."""
    file_numbers = count()

    def write_and_stream(table, *records):
        write_file(tmp_path / table / f"{next(file_numbers)}.parquet", table, records)
        return read_folder_stream(spark, tmp_path / table, table, files_per_batch=1)

    return write_and_stream


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def jobs(spark):
    """Return three scrape jobs: jobs 1 and 2 share a label, and job 3 fails validation."""
    return create_df(
        spark,
        "scrape_jobs",
        add_sequential_ids(
            "job_id", [job("gym", "ukv"), job("gym", "ukv"), job("", "ukv")]
        ),
    )


@pytest.fixture(params=["whole tables", "buckets"])
def either_plan(request, monkeypatch):
    """Run the test with both key lookup strategies: full table scan and bucket pruning."""
    if request.param == "buckets":
        monkeypatch.setattr(frames, "SMALL_INPUT_BYTES", 0)


def crash_after_writing(streaming_job, stream):
    """Simulate a crash after the job writes its next batch but before Spark commits it to the checkpoint."""
    original_commit = streaming_job.commit

    def commit_and_crash(batch, batch_id):
        original_commit(batch, batch_id)
        raise InterruptedError("made-up crash")

    streaming_job.commit = commit_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        streaming_job.catch_up(stream)


def incoming_lead(seq, job_id, name, **fields):
    return dict(seq=seq, job_id=job_id, business_name=name, **fields)


def test_ingest_keeps_lowest_seq_even_when_it_arrives_late(spark, arrive, folder, jobs):
    first_stream = arrive(
        "incoming_leads",
        incoming_lead(5, 1, "A"),
        incoming_lead(6, 1, None),
        incoming_lead(7, 3, "Refused"),
    )
    crash_after_writing(LeadIngestJob(spark, folder, jobs), first_stream)
    second_stream = arrive(
        "incoming_leads",
        incoming_lead(2, 2, "A"),
        incoming_lead(8, 2, ""),
        incoming_lead(7, 3, "Refused"),
    )
    restarted_job = LeadIngestJob(spark, folder, jobs)
    assert rows(restarted_job.catch_up(second_stream), "seq", "business_name") == [
        (2, "A"),
        (6, ""),
    ]
    assert rows(restarted_job.quarantine.read(), "seq") == [7]


def test_late_row_supersedes_lead_and_restores_its_dropped_duplicate(
    spark, arrive, folder, either_plan
):
    leads = [
        lead("A", seq=5, email="e"),
        lead("B", seq=6, email="e"),
        lead("C", "R2", seq=7, phone="p"),
    ]
    first_stream = arrive("raw_leads", *leads)
    assert rows(RescoringJob(spark, folder).catch_up(first_stream), "seq") == [5, 7]
    late_stream = arrive("raw_leads", lead("A", " R1 ", seq=1))
    crash_after_writing(RescoringJob(spark, folder), late_stream)
    assert rows(RescoringJob(spark, folder).catch_up(late_stream), "seq") == [1, 6, 7]
    RescoringJob(spark, folder).scored_leads.compact()
    run_emptying_stream = arrive("raw_leads", lead(None, "R2", seq=2, phone="p"))
    assert rows(RescoringJob(spark, folder).catch_up(run_emptying_stream), "seq") == [
        1,
        6,
    ]


def test_incremental_rescoring_matches_full_recompute_after_each_batch(spark, folder):
    rng = random.Random(0)

    def random_value():
        return rng.choice(["", "", *map(str, range(1, 40))])

    records = [
        lead(
            random_value(),
            f"R{seq % 100}",
            seq=seq,
            email=random_value(),
            phone=random_value(),
        )
        for seq in range(3000)
    ]
    rng.shuffle(records)
    rescoring = RescoringJob(spark, folder)
    for batch_id, (start, stop) in enumerate([(0, 1500), (1400, 2900), (2900, 3000)]):
        rescoring.commit(create_df(spark, "raw_leads", records[start:stop]), batch_id)
        assert rows(rescoring.read()) == rows(
            clean_leads(create_df(spark, "raw_leads", records[:stop]))
        )


def test_rows_scanned_for_late_leads_do_not_grow_with_run_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(buckets, "ROWS_PER_PAGE", 20)
    original_pick = buckets.BucketKeyFilter.pick
    scan_totals = []

    def make_leads(num_rows, seq_expr, step=1):
        """Generate leads, a third of which share an email address."""
        fields = (
            "concat('n', id) AS business_name",
            "if(id % 3 = 0, 'hot', concat('e', id)) AS email",
            "'R' AS spin",
        )
        return materialize(
            spark.range(step, num_rows * step + 1, step).selectExpr(
                f"{seq_expr} AS seq", *fields
            )
        )

    def spy_pick(key_filter, table):
        scan_totals[-1] += count_scanned_rows(
            matched_df := original_pick(key_filter, table), among=table.inputFiles()
        )
        return matched_df

    for size in (10_000, 100_000):
        rescoring = RescoringJob(spark, tmp_path / str(size))
        rescoring.commit(make_leads(size, "id"), 0)
        scan_totals.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(buckets.BucketKeyFilter, "pick", spy_pick)
            rescoring.commit(make_leads(100, "-id", step=97), 1)
        assert rescoring.read().selectExpr("count(*)", "count_if(seq < 0)").first() == (
            size - size // 3 + 1,
            68,
        )
    assert 0 < scan_totals[1] < 1.2 * scan_totals[0] < 10_000


def test_lookup_keys_are_not_recomputed_from_index(spark, folder, monkeypatch):
    rescoring = RescoringJob(spark, folder)
    original_init = buckets.BucketKeyFilter.__init__
    input_files = []
    rescoring.commit(
        create_df(
            spark,
            "raw_leads",
            [lead("A", seq=5, email="e"), lead("B", seq=6, email="e")],
        ),
        0,
    )

    def spy_init(key_filter, keys):
        input_files.extend(keys.inputFiles())
        original_init(key_filter, keys)

    monkeypatch.setattr(buckets.BucketKeyFilter, "__init__", spy_init)
    rescoring.commit(create_df(spark, "raw_leads", [lead("A", seq=1)]), 1)
    assert rows(rescoring.read(), "seq") == [1, 6]
    assert input_files and not any(
        rescoring.scored_leads.index.path in file for file in input_files
    )


def test_batch_reads_one_role_per_lookup_and_indexes_each_rule_in_one_scan(
    spark, folder, monkeypatch, either_plan
):
    monkeypatch.setattr(buckets, "ROWS_PER_PAGE", 20)
    rescoring = RescoringJob(spark, folder)
    original_pick = buckets.BucketKeyFilter.pick
    lookup_scan_counts = []
    write_scan_counts = []
    original_write = rescoring.scored_leads.index.write

    def make_leads(start):
        fields = (
            f"concat('{name}', id) AS {name}"
            for name in ("business_name", "email", "phone")
        )
        return materialize(
            spark.range(start, start + 2000, 1, 1).selectExpr(
                "id AS seq", "'R' AS spin", *fields
            )
        )

    def spy_pick(key_filter, table):
        lookup_scan_counts.append(
            count_scanned_rows(table) if "role" in table.columns else 0
        )
        return original_pick(key_filter, table)

    def spy_write(entries, batch_id):
        write_scan_counts.append(count_scanned_rows(entries))
        return original_write(entries, batch_id)

    rescoring.commit(make_leads(0), 0)
    monkeypatch.setattr(buckets.BucketKeyFilter, "pick", spy_pick)
    monkeypatch.setattr(rescoring.scored_leads.index, "write", spy_write)
    rescoring.commit(make_leads(2000), 1)
    assert 2000 <= max(lookup_scan_counts) < 2500
    assert write_scan_counts == [3 * 2000]
    assert rescoring.read().count() == 4000


def test_rescoring_handles_null_strings_duplicate_rows_and_empty_batch(spark, folder):
    initial_leads = [
        lead("A", None, seq=5, phone="p"),
        lead("B", None, seq=6, phone="p"),
        lead("C", seq=7, email="e"),
    ]
    late_leads = [lead("A", "", seq=1), lead(None, seq=2, email="e"), initial_leads[0]]
    rescoring = RescoringJob(spark, folder)
    for batch_id, (records, expected_seqs) in enumerate(
        [(initial_leads * 2, [5, 7]), ([], [5, 7]), (late_leads * 2, [1, 6])]
    ):
        rescoring.commit(create_df(spark, "raw_leads", records), batch_id)
        assert rows(rescoring.read(), "seq") == expected_seqs


def test_leads_published_without_index_can_be_superseded(spark, folder, monkeypatch):
    monkeypatch.setattr(frames, "SMALL_INPUT_BYTES", 0)
    rescoring = RescoringJob(spark, folder)
    with monkeypatch.context() as legacy_format_patch:
        legacy_format_patch.setattr(
            rescoring.scored_leads.index, "write", lambda *args: None
        )
        rescoring.commit(
            create_df(
                spark,
                "raw_leads",
                [lead("A", seq=5, email="e"), lead("B", seq=6, email="e")],
            ),
            0,
        )
    rescoring.commit(create_df(spark, "raw_leads", [lead("A", seq=1)]), 1)
    assert rows(rescoring.read(), "seq") == [1, 6]


def test_late_captures_insert_update_and_delete_leads(spark, arrive, folder, jobs):
    start_ids = count(1, 10)

    def run_step(runner, searches=(), listings=(), sites=()):
        pages_by_table = zip(
            ("search_pages", "listing_pages", "site_pages"), (searches, listings, sites)
        )
        streams = [
            arrive(table, *add_sequential_ids("page_id", pages, next(start_ids)))
            for table, pages in pages_by_table
        ]
        harvest_job = HarvestJob(
            spark, folder, jobs, create_df(spark, "city_responses", [])
        )
        runner(harvest_job, parse_capture_streams(*streams))
        return rows(harvest_job.read(), "link_rank", "business_name", "email")

    same_name_listings = [
        listing_page("a", listing("Gym"), attempt=2),
        listing_page("b", listing("Gym", website="b.test")),
    ]
    search_pages = [search_page(1, "gym", "ukv", feed("a", "b"))]
    assert run_step(
        HarvestJob.catch_up,
        search_pages,
        same_name_listings,
        [site_page("b.test", "hi@b.test")],
    ) == [(1, "Gym", "")]
    assert run_step(
        crash_after_writing, listings=[listing_page("a", listing("Sign in"))]
    ) == [(2, "Gym", "hi@b.test")]
    newer_pages = [
        site_page("b.test", "", minutes=1),
        site_page("b.test", None, minutes=2),
    ]
    assert run_step(HarvestJob.catch_up, sites=newer_pages) == [(2, "Gym", "")]


def test_deletes_are_preserved_when_batch_folders_are_merged(
    spark, arrive, folder, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    arrive("raw_leads", lead("A", seq=8, email="e"), lead("Z", seq=9))
    for late_lead in (
        lead("Y", "R2", seq=20),
        lead("B", seq=7, email="e"),
        lead("Z", seq=6),
    ):
        stream = arrive("raw_leads", late_lead)
    assert rows(RescoringJob(spark, folder).catch_up(stream), "seq") == [6, 7, 20]
    restore_a_stream = arrive("raw_leads", lead("B", seq=5))
    crash_after_writing(RescoringJob(spark, folder), restore_a_stream)
    scored_df = RescoringJob(spark, folder).catch_up(restore_a_stream)
    assert rows(scored_df, "seq") == [5, 6, 8, 20]
    assert {file.split("/")[-2] for file in scored_df.inputFiles()} == {
        "merged-00000000-00000003",
        "batch-00000004",
    }


def test_monitor_reorders_late_events(spark, arrive, folder, jobs):
    crash_after_writing(
        RunMonitorJob(spark, folder, jobs),
        arrive("run_events", event(1, 3, "log", message="later")),
    )
    monitor = RunMonitorJob(spark, folder, jobs)
    monitor.catch_up(
        arrive(
            "run_events", event(1, 1, "run_start"), event(1, 3, "log", message="later")
        )
    )
    actual = rows(
        monitor.read(NOON + timedelta(seconds=61)),
        "business_type",
        "elapsed_seconds",
        "log_lines",
        "log",
    )
    assert actual == [("gym", 60, 2, "Starting scrape\nlater")]


def test_monitor_bounds_log_state_and_deduplicates_old_city_event(
    spark, arrive, folder, jobs
):
    city_event = event(1, 2, "city_done", city_leads_count=7, total_leads=2**62 + 1)
    city_events = [
        city_event,
        event(1, 3, "city_done", city_leads_count=1, total_leads=2**62 + 3),
    ]
    log_events = (
        event(1, number, "log", message=str(number)) for number in range(4, 900)
    )
    arrive("run_events", event(1, 1, "run_start"), *city_events, *log_events)
    monitor = RunMonitorJob(spark, folder, jobs)
    actual = rows(
        monitor.catch_up(arrive("run_events", city_event, event(1, 900, "odd"))),
        "run_leads",
        "total_leads",
        "log",
    )
    assert actual == [(8, 2**62 + 3, "\n".join(map(str, range(800, 900))))]
    state_df = spark.read.format("statestore").load(f"{folder}/checkpoint")
    assert rows(state_df.selectExpr("size(value.groupState.event)")) == [(103,)]


def test_progress_follows_event_order_not_arrival_order(spark, arrive, folder):
    done_event = event(1, 3, "city_done", city_index=29, total_cities=100)
    columns = ("state", "city", "progress_pct")
    assert rows(
        RunProgressJob(spark, folder).catch_up(arrive("run_events", done_event)),
        *columns,
    ) == [("running", "", 28)]
    late_stream = arrive(
        "run_events",
        event(1, 2, "city_start", city="Alton", city_index=2, total_cities=3),
        done_event,
    )
    crash_after_writing(RunProgressJob(spark, folder), late_stream)
    status_df = RunProgressJob(spark, folder).catch_up(
        arrive("run_events", event(2, 1, "run_done"))
    )
    assert rows(status_df, *columns) == [
        ("completed", "", 100),
        ("running", "Alton", 28),
    ]


def test_live_stats_count_replayed_batch_once(spark, arrive, folder):
    def collect_stats(stats_df):
        return rows(stats_df.where("section IN ('stats', 'runs')"), "label", "amount")

    assert collect_stats(LiveStatsJob(spark, folder).read()) == [
        ("avg_completeness", 0),
        ("avg_score", 0),
        ("total_leads", 0),
    ]
    crash_after_writing(
        LiveStatsJob(spark, folder),
        arrive("saved_leads", lead("A", seq=1, lead_score="10")),
    )
    stats_df = LiveStatsJob(spark, folder).catch_up(
        arrive("saved_leads", lead("A", seq=2, lead_score="0.1"))
    )
    assert collect_stats(stats_df) == [
        ("R1", 2),
        ("avg_completeness", 0),
        ("avg_score", 5.1),
        ("total_leads", 2),
    ]


def test_only_newer_successful_capture_updates_site_contacts(spark, arrive, folder):
    first_pages = [
        site_page("a", "first@a.test", minutes=5),
        site_page("b", "first@b.test"),
    ]
    SiteContactsJob(spark, folder).catch_up(
        arrive("site_pages", *add_sequential_ids("page_id", first_pages))
    )
    second_pages = [
        site_page("a", "older@a.test"),
        site_page("a", None, minutes=9),
        site_page("b", ""),
    ]
    contacts_df = SiteContactsJob(spark, folder).catch_up(
        arrive("site_pages", *add_sequential_ids("page_id", second_pages, start=3))
    )
    assert rows(contacts_df, "url", "page_id", "email") == [
        ("a", 1, "first@a.test"),
        ("b", 5, ""),
    ]


def test_leads_are_published_only_after_their_run_succeeds(
    spark, arrive, folder, jobs, either_plan
):
    def run_step(leads, events):
        runs = BackgroundRuns(spark, folder, jobs)
        return rows(
            runs.catch_up(
                arrive("incoming_leads", *leads), arrive("run_events", *events)
            ),
            "seq",
        )

    assert (
        run_step(
            [incoming_lead(1, 2, "A"), incoming_lead(2, 1, "A")],
            [event(2, 1, "run_cancelled")],
        )
        == []
    )
    assert run_step([], [event(1, 1, "run_done"), event(3, 1, "run_done")]) == [2]
    assert run_step(
        [
            incoming_lead(3, 1, "Late"),
            incoming_lead(2, 1, "A"),
            incoming_lead(4, 3, "Refused"),
        ],
        [],
    ) == [2, 3]
    runs = BackgroundRuns(spark, folder, jobs)
    assert rows(runs.raw_leads(), "seq") == [1, 2, 3, 4]
    assert rows(runs.status.read(), "run_id", "progress_pct") == [
        (1, 100),
        (2, 0),
        (3, 100),
    ]
    assert rows(runs.refused_jobs.read(), "job_id") == [3]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_splits_table_into_multiple_batches(spark, tmp_path, folder, files):
    pages = add_sequential_ids(
        "page_id", [site_page(str(number), "") for number in range(60)]
    )
    for file_index in range(files):
        write_file(
            tmp_path / "site_pages.parquet" / f"{file_index}.parquet",
            "site_pages",
            pages[file_index::files],
        )
    contacts_job = SiteContactsJob(spark, folder)
    assert (
        contacts_job.catch_up(
            replay_table(spark, tmp_path, "site_pages", batches=3)
        ).count()
        == 60
    )
    assert contacts_job.contacts.next_batch_id() == 3
