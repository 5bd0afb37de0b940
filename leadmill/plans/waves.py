"""Commit a harvest in waves (batches of cities), so that an interruption loses at most one wave.

Each wave writes its leads, then its events, then its ledger entries. Every write is idempotent and
atomically replaces whole runs or jobs. Wherever a harvest is interrupted, harvesting the cities
missing from the ledger therefore produces the same store as an uninterrupted harvest.
"""

import logging
import math
from bisect import bisect_left
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.frames import get_input_bytes
from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import Scratch, materialize
from leadmill.operators import events
from leadmill.operators.harvest import (
    HARVEST_ORDER,
    CaptureTables,
    HarvestOptions,
    collect_leads,
    run_sizes,
    get_search_results,
    compute_search_yields,
    join_listing_details,
)
from leadmill.operators.jobs import MAX_CITIES
from leadmill.operators.ledger import get_finished_cities
from leadmill.operators.runs import first_in_each_run
from leadmill.operators.searches import find_failed_pages
from leadmill.sources.parsed_pages import CachedCaptures
from leadmill.sources.store import LeadStore

# Every wave scans the captures for its pages, so use one wave per this many bytes of links and cap the wave count.
LINK_BYTES_PER_WAVE = 16 << 20
MAX_WAVES = 6

_LEAD_OCCURRENCE_COLUMNS = ("job_id", "city_rank", "business_name")

log = logging.getLogger(__name__)


def quarantine_pages(search_pages: DataFrame, store: LeadStore) -> DataFrame:
    """Add search pages without a results feed to `quarantined_pages`, skipping duplicates, and return that table."""
    return store.table("quarantined_pages", large_values=True).add_new(
        find_failed_pages(search_pages), ["page_id"]
    )


def _is_before_halt() -> Column:
    """Return a predicate that is true if a search precedes its job's halt or the job has no halt."""
    return F.col("last_city").isNull() | (F.col("city_rank") <= F.col("last_city"))


def _with_halts(results: DataFrame, halts: list[DataFrame]) -> DataFrame:
    """Add the `last_city` and `error` of the job's earliest halt to each search, or nulls if there is none."""
    null_columns = {
        "last_city": F.lit(None).cast("bigint"),
        "error": F.lit(None).cast("string"),
    }
    if not halts:
        return results.withColumns(null_columns)
    empty_halts = results.select("job_id").withColumns(null_columns).limit(0)
    all_halts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        halts,
        empty_halts,
    )
    earliest = (
        all_halts.dropna(subset="last_city")
        .groupBy("job_id")
        .agg(F.min(F.struct(*null_columns)).alias("halt"))
    )
    return results.join(earliest.select("job_id", "halt.*"), "job_id", "left")


class WaveHarvest:
    """A single harvest attempt for a set of valid jobs, either from scratch or resumed from the given ledger.

    A job's `load_no` is the load number of its first attempt. Its first wave takes ownership of the run and deletes
    the previous owner's leads. Once that load or a later one owns the run, all of the run's stored leads are retained.
    They are also retained for a job that was started elsewhere, whose `load_no` is null.
    """

    def __init__(
        self,
        jobs: DataFrame,
        captures: CaptureTables,
        store: LeadStore,
        options: HarvestOptions,
        ledger: DataFrame | None,
    ) -> None:
        self.jobs = jobs
        self.store = store
        self.options = options
        self.ledger = ledger
        self.captures = CachedCaptures(
            **vars(captures) | {"folder": store.path("parsed_pages")}
        )
        self.runs = jobs.groupBy("spin").agg(F.max("load_no").alias("since"))
        self._load_no = store.raw_leads.next_batch_id()
        self._requests_seen = store.stop_requests.next_batch_id()
        self._has_reported = False

    def run(self, stop_after: DataFrame | None = None) -> DataFrame:
        """Run the harvest and return the searches that were pending.

        Jobs in `stop_after` halt after their `last_city` and are marked as failed if they have an `error`. Stop requests
        are polled before each wave. If the harvest itself fails or is interrupted, its open runs get terminal events.
        """
        try:
            return self._harvest([] if stop_after is None else [stop_after])
        except (Exception, KeyboardInterrupt) as error:
            if self.options.write_events:
                self._report_end(error)
            raise

    def stored_leads(self, runs: DataFrame) -> DataFrame:
        """Return the stored leads for a subset of `self.runs`, excluding stale rows that have yet to be replaced."""
        return self.store.raw_leads.read_runs(self._standing(runs)).drop("owner")

    def _harvest(self, halts: list[DataFrame]) -> DataFrame:
        if self.ledger is None:
            self.store.ledger.upsert(self.jobs)
            if self.options.write_events:
                self.store.run_events.upsert(
                    events.assign_event_seq(events.build_start_events(self.jobs))
                )
        results = get_search_results(
            self.jobs,
            self.captures,
            self.options,
            self.ledger,
            lambda pages: quarantine_pages(pages, self.store),
        )
        reporter = (
            _ProgressReporter(self, results) if self.options.write_events else None
        )

        for prev_end_rank, end_rank in pairwise([0, *self._wave_ends(results)]):
            halts += self._new_stop_requests(prev_end_rank)
            searches = _with_halts(results, halts)
            wave_searches = searches.where(
                _is_before_halt()
                & F.col("city_rank").between(prev_end_rank + 1, end_rank)
            )
            visits = join_listing_details(wave_searches, self.captures)
            self._store_leads(
                collect_leads(visits, self.captures),
                wave_searches if prev_end_rank else None,
            )
            is_processed = _is_before_halt() & (F.col("city_rank") <= end_rank)
            if reporter:
                reporter.report(searches, visits, is_processed)
                self._has_reported = True
            self._store_ledger(searches, is_processed & F.col("links").isNotNull())
        return results

    def _new_stop_requests(self, last_city: int) -> list[DataFrame]:
        first_request_no, self._requests_seen = (
            self._requests_seen,
            self.store.stop_requests.next_batch_id(),
        )
        if first_request_no == self._requests_seen:
            return []
        new_requests = self.store.stop_requests.read().where(
            F.col("request_no") >= first_request_no
        )
        return [new_requests.select("job_id", F.lit(last_city).alias("last_city"))]

    def _report_end(self, error: BaseException) -> None:
        """Write terminal events for the runs this attempt leaves open. A failure here must not mask the original error."""
        message = (
            None
            if isinstance(error, KeyboardInterrupt)
            else str(error) or type(error).__name__
        )
        try:
            stored_events, open_runs = self.store.run_events.read(), self.jobs.select(
                F.col("job_id").alias("run_id")
            )
            if self._has_reported:
                open_runs = open_runs.join(
                    stored_events.where(F.col("city_rank") > MAX_CITIES),
                    "run_id",
                    "left_anti",
                )
            halted_jobs = open_runs.select(
                F.col("run_id").alias("job_id"),
                F.lit(message).cast("string").alias("error"),
            )
            halt_events = events.build_halt_events(halted_jobs)
            prior_events = skew_aware_join(
                stored_events.where(F.col("city_rank") <= MAX_CITIES),
                open_runs,
                ["run_id"],
                "left_semi",
            )
            self.store.run_events.upsert(
                events.assign_event_seq(
                    prior_events.select(*halt_events.columns).union(halt_events)
                )
            )
        except Exception:
            log.exception("the end of the runs could not be recorded")

    def _standing(self, runs: DataFrame) -> DataFrame:
        """Return the manifest entries for `runs`, excluding runs owned by a load older than that of their jobs."""
        entries = skew_aware_join(
            self.store.raw_leads.manifest(), runs, ["spin"], "inner"
        )
        return materialize(
            entries.where(F.coalesce(F.col("owner") >= F.col("since"), F.lit(True)))
        )

    def _wave_ends(self, results: DataFrame) -> list[int]:
        """Return the last city rank of each wave, chosen so that the waves have roughly equal search counts."""
        num_waves = self.options.waves or min(
            math.ceil(get_input_bytes(results) / LINK_BYTES_PER_WAVE), MAX_WAVES
        )
        if num_waves <= 1:
            return [MAX_CITIES]
        counts_by_rank = dict(results.groupBy("city_rank").count().collect())
        cumulative_counts = list(
            accumulate(counts_by_rank.get(rank, 0) for rank in range(MAX_CITIES + 1))
        )
        end_ranks = {
            bisect_left(cumulative_counts, cumulative_counts[-1] * wave / num_waves)
            for wave in range(1, num_waves)
        }
        return [
            *sorted(
                rank
                for rank in end_ranks
                if cumulative_counts[rank] < cumulative_counts[-1]
            ),
            MAX_CITIES,
        ]

    def _store_leads(self, leads: DataFrame, later_wave: DataFrame | None) -> None:
        """Write a wave's leads. The first wave replaces all the jobs' runs; later waves only those they have searches for."""
        if self.ledger is None and later_wave is None:
            self.store.replace_runs(leads, clear=self.jobs)
            return
        runs = (
            self.runs
            if later_wave is None
            else self.runs.join(later_wave.select("spin").distinct(), "spin")
        )
        retained_entries = self._standing(runs)
        run_owners = runs.join(
            retained_entries.groupBy("spin").agg(F.max("owner").alias("owner")),
            "spin",
            "left",
        )
        owner = F.coalesce(F.greatest("since", "owner"), F.lit(self._load_no))
        load_no = F.when(F.col("load_no").isNull(), self._load_no).otherwise(owner)
        job_loads = self.jobs.join(run_owners, "spin").select(
            "job_id", load_no.alias("load_no"), owner.alias("owner")
        )
        new_leads = skew_aware_join(leads, job_loads, ["job_id"])
        all_leads = self.store.raw_leads.read_runs(retained_entries).unionByName(
            new_leads, allowMissingColumns=True
        )
        # Leads imported, delivered or carried over by a batch take precedence; the rest are deduplicated in harvest order.
        has_precedence = F.col("seq").isNotNull() | (F.col("load_no") < F.col("owner"))
        dedup_order = [
            F.when(has_precedence, F.col("load_no")).asc_nulls_last(),
            "seq",
            *HARVEST_ORDER,
            "load_no",
        ]
        self.store.replace_runs(first_in_each_run(all_leads, dedup_order), clear=runs)

    def _store_ledger(self, results: DataFrame, is_finished: Column) -> None:
        """Record the finished cities of jobs that still have pending cities, and remove the other jobs from the ledger."""
        pending_counts = (
            results.where(~is_finished)
            .groupBy("job_id")
            .agg(F.count("*").alias("pending_cities"))
        )
        entries = results.where(is_finished).select(
            "job_id", "city", F.lit("harvest").alias("origin")
        )
        if self.ledger is not None:
            entries = entries.unionByName(
                get_finished_cities(self.ledger).withColumn("origin", F.lit("ledger"))
            )
        entries = skew_aware_join(entries, pending_counts, ["job_id"], "left_semi")
        open_jobs = self.jobs.join(pending_counts, "job_id")
        self.store.ledger.upsert(
            entries.unionByName(open_jobs, allowMissingColumns=True), clear=self.jobs
        )


class _ProgressReporter:
    """Rewrites a harvest's run events after each wave, preserving the events of cities from earlier attempts."""

    def __init__(self, harvest: WaveHarvest, results: DataFrame) -> None:
        self._store = harvest.store
        self._jobs = harvest.jobs
        self._sizes = run_sizes(self._store.raw_leads.read())

        def filter_to_prior_cities(df: DataFrame) -> DataFrame:
            job_rows = skew_aware_join(
                df, self._jobs.select("job_id"), ["job_id"], "left_semi"
            )
            return job_rows.where(F.col("city_rank") <= MAX_CITIES).join(
                results, ["job_id", "city_rank"], "left_anti"
            )

        stored_events = filter_to_prior_cities(
            self._store.run_events.read().withColumn("job_id", F.col("run_id"))
        )
        jobs_without_start = self._jobs.join(
            stored_events.where(F.col("city_rank") == 0), "job_id", "left_anti"
        )
        start_events = events.build_start_events(jobs_without_start)
        self._earlier = start_events.union(stored_events.select(*start_events.columns))
        self._sightings = []
        if harvest.ledger is not None:
            self._sightings.append(
                filter_to_prior_cities(harvest.stored_leads(harvest.runs)).select(
                    *_LEAD_OCCURRENCE_COLUMNS
                )
            )

    def report(
        self, searches: DataFrame, visits: DataFrame, is_processed: Column
    ) -> None:
        """Upsert the events of all searches processed so far, given the visits of the latest wave."""
        self._sightings.append(
            visits.where(F.col("outcome") == "lead").select(*_LEAD_OCCURRENCE_COLUMNS)
        )
        yields = compute_search_yields(
            searches.where(is_processed),
            reduce(DataFrame.union, self._sightings),
            self._sizes,
        )
        search_struct = F.struct(
            "city_rank",
            "city",
            "planned_cities",
            "error",
            _is_before_halt().alias("is_due"),
        )
        next_searches = (
            searches.where(~is_processed)
            .groupBy("job_id")
            .agg(F.min(search_struct).alias("following"))
        )
        halted_jobs = next_searches.select("job_id", "following.*").where("NOT is_due")
        with Scratch() as scratch:
            progress_events = scratch.materialize(
                self._earlier.union(events.build_city_events(yields))
            )
            end_events = events.build_end_events(
                progress_events,
                self._jobs.select("job_id").join(next_searches, "job_id", "left_anti"),
            )
            self._store.run_events.upsert(
                events.assign_event_seq(
                    progress_events.union(end_events).union(
                        events.build_halt_events(halted_jobs)
                    )
                )
            )
