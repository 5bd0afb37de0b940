"""Command-line interface: `python -m leadmill COMMAND ...` or `spark-submit leadmill/__main__.py COMMAND ...`.

Exits with 0 on success, 3 if there were no leads to score, and 1 on error.
"""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators.browse import LeadFilter, LeadSort
from leadmill.operators.harvest import HarvestOptions
from leadmill.operators.jobs import (
    DEFAULT_CITIES,
    JobRequest,
    create_job_table,
    refused_jobs,
)
from leadmill.operators.requests import search_index, search_matches
from leadmill.operators.screening import screen_leads
from leadmill.operators.searches import QUICK_MODE_LINKS, SEARCH_URL_TEMPLATE
from leadmill.plans import (
    cleaning,
    dashboard,
    delivery,
    harvest,
    history,
    sites,
    supervision,
)
from leadmill.plans.harvest import ExitCode
from leadmill.session import build_session
from leadmill.sources.inputs import read_captures, read_saved_leads, read_table
from leadmill.sources.lead_folders import read_folder
from leadmill.sources.search_index import SearchIndex
from leadmill.sources.store import LeadStore
from leadmill.sources.web import MAX_PAGE_BYTES, Webhook, http_get

# Read the webhook secret from the environment so that it does not appear in process listings.
WEBHOOK_SECRET_ENV_VAR = "LEADMILL_WEBHOOK_SECRET"

log = logging.getLogger("leadmill")


def _report_result(result: cleaning.CleaningResult) -> ExitCode:
    print(json.dumps(result.summary.asDict()))
    return ExitCode.SUCCESS if result.has_input else ExitCode.NO_LEADS


def _options(args: argparse.Namespace, share_searches: bool = False) -> HarvestOptions:
    max_links = QUICK_MODE_LINKS if args.quick else None
    return HarvestOptions(
        args.search_url,
        max_links,
        share_searches,
        args.waves,
        write_events=not args.no_events,
    )


def _table(store: LeadStore, args: argparse.Namespace, table_name: str) -> DataFrame:
    return read_table(store.spark, args.data, table_name)


def _run_import(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Load an existing lead history and resume ledger into the store."""
    history.import_history(_table(store, args, "raw_leads"), store)
    history.import_ledger(_table(store, args, "city_ledger"), store)
    return ExitCode.SUCCESS


def _harvest(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Harvest one job, or else the table of jobs, and score the whole history."""
    is_single_job = args.business_type is not None
    if is_single_job:
        jobs = create_job_table(
            store.spark, [JobRequest(args.business_type, args.country, args.max_cities)]
        )
        if rejected_job := refused_jobs(jobs).first():
            raise ValueError(rejected_job.error)
    else:
        jobs = _table(store, args, "scrape_jobs")
    webhook = (
        Webhook(args.webhook, os.environ.get(WEBHOOK_SECRET_ENV_VAR))
        if args.webhook
        else None
    )
    captures = read_captures(store.spark, args.data)
    result = harvest.harvest_and_score(
        jobs, captures, store, _options(args, is_single_job), webhook
    )
    if result.cleaning is not None:
        _report_result(result.cleaning)
    return result.status


def _run_resume(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Finish interrupted jobs and score the whole history."""
    harvest.resume(
        _table(store, args, "scrape_jobs"),
        read_captures(store.spark, args.data),
        store,
        _options(args),
    )
    if open_job_count := harvest.get_open_jobs(store).count():
        log.warning(
            "%d jobs still lack a search; the backlog command lists what to capture",
            open_job_count,
        )
    return _run_clean(store, args)


def _run_supervise(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Harvest the table of jobs, report how each run ended, and score the history only if one has succeeded."""
    jobs = _table(store, args, "scrape_jobs")
    captures = read_captures(store.spark, args.data)
    result = supervision.supervise(jobs, captures, store, _options(args))
    exit_code = (
        ExitCode.NO_LEADS
        if result.cleaning is None
        else _report_result(result.cleaning)
    )
    return ExitCode.ERROR if result.error else exit_code


def _run_stop(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Ask the running harvest to cancel some jobs before its next wave."""
    job_ids = store.spark.createDataFrame(
        [(job_id,) for job_id in args.job_ids], "job_id BIGINT"
    )
    supervision.request_stop(job_ids, store)
    return ExitCode.SUCCESS


def _run_deliver(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Send the payloads in the outbox that have no receipt from a webhook."""
    if not store.table("payloads").exists():
        return ExitCode.NO_LEADS
    delivery.resume_delivery(
        store, Webhook(args.webhook, os.environ.get(WEBHOOK_SECRET_ENV_VAR))
    )
    return ExitCode.SUCCESS


def _index(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Bring the search index up to date with the saved list."""
    store.search_index.update(read_saved_leads(store.spark, args.data))
    return ExitCode.SUCCESS


def _get_search_source(
    store: LeadStore, args: argparse.Namespace
) -> DataFrame | SearchIndex:
    if not args.indexed:
        return read_saved_leads(store.spark, args.data)
    if not store.search_index.exists():
        raise FileNotFoundError(
            "the store has no search index; run the index command first"
        )
    return store.search_index


def _run_search(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Find the leads of every saved search term."""
    search_fn = search_index if args.indexed else search_matches
    store.table("search_matches").overwrite(
        search_fn(_get_search_source(store, args), _table(store, args, "lead_requests"))
    )
    return ExitCode.SUCCESS


def _run_screen(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Look up every delivered lead in the saved list."""
    search_source = _get_search_source(store, args)
    store.table("screened_leads").overwrite(
        screen_leads(_table(store, args, "incoming_leads"), search_source)
    )
    return ExitCode.SUCCESS


def _run_backlog(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """List the searches, listings and websites that the jobs still lack."""
    jobs = _table(store, args, "scrape_jobs")
    captures = read_captures(store.spark, args.data)
    harvest.publish_backlog(jobs, captures, store, HarvestOptions(args.search_url))
    return ExitCode.SUCCESS


def _run_batch(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Harvest the table of jobs into the scored list, or at first the saved list, keeping every name once."""
    jobs = _table(store, args, "scrape_jobs")
    if args.unstarted:
        jobs = harvest.get_unstarted_jobs(jobs, store)
    existing_leads = (
        store.lead_list()
        if store.scored_leads.exists()
        else _table(store, args, "saved_leads")
    )
    result = harvest.run_batch(
        jobs,
        read_captures(store.spark, args.data),
        existing_leads,
        store,
        _options(args),
    )
    return _report_result(result.cleaning)


def _run_clean(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Clean and score the stored history."""
    return _report_result(cleaning.clean_history(store))


def _run_score_files(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Clean and score a folder of raw CSV files into a folder of scored ones."""
    return _report_result(
        cleaning.score_files(read_folder(store.spark, args.source), store, args.output)
    )


def _run_prospect(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Archive and summarise the captured websites and turn them into prospects."""
    sites.build_prospects(_table(store, args, "site_pages"), store)
    return ExitCode.SUCCESS


def _run_refresh(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Fill gaps in the scored leads from their websites."""
    if not store.scored_leads.exists():
        return ExitCode.NO_LEADS
    scored_leads = store.scored_leads.read()
    pages = _table(store, args, "site_pages")
    if args.fetch:
        sites.fetch_missing_sites(
            scored_leads, pages, store, partial(http_get, max_bytes=args.max_page_bytes)
        )
    sites.refresh_contacts(scored_leads, pages, store)
    return ExitCode.SUCCESS


def _run_publish(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Publish a new edition of the dashboard from the scored leads."""
    if not store.scored_leads.exists():
        return ExitCode.NO_LEADS
    dashboard.publish_dashboard(store.scored_leads.read(), store)
    return ExitCode.SUCCESS


def _run_serve(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Store the repaired saved list with its ids, and answer the saved requests from it."""
    leads = dashboard.publish_saved_list(
        read_saved_leads(store.spark, args.data), store
    )
    dashboard.serve_requests(leads, _table(store, args, "lead_requests"), store)
    return ExitCode.SUCCESS


def _run_changes(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Publish the scored leads that were added, changed or removed since the last time."""
    if not store.scored_leads.exists():
        return ExitCode.NO_LEADS
    delivery.publish_changes(store)
    return ExitCode.SUCCESS


def _run_export(store: LeadStore, args: argparse.Namespace) -> ExitCode:
    """Export filtered, sorted scored leads as CSV."""
    lead_filter = LeadFilter(
        **{field.name: getattr(args, field.name) for field in fields(LeadFilter)}
    )
    if not store.scored_leads.exists():
        return ExitCode.NO_LEADS
    delivery.export_leads(
        store.lead_list(),
        args.output,
        lead_filter,
        LeadSort(args.sort_by, args.sort_order),
    )
    return ExitCode.SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadmill", description="Turn captured web pages into scored sales leads."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, reads_data: bool = False, harvests: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store", required=True, help="folder of the lead store"
        )
        if reads_data or harvests:
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        if harvests:
            subparser.add_argument(
                "--quick",
                action="store_true",
                help=f"read {QUICK_MODE_LINKS} listings per search",
            )
            subparser.add_argument(
                "--waves",
                type=int,
                help="how often to save; by default it depends on the size",
            )
            subparser.add_argument(
                "--no-events", action="store_true", help="do not write progress events"
            )
        if harvests or handler is _run_backlog:
            subparser.add_argument(
                "--search-url",
                default=SEARCH_URL_TEMPLATE,
                help="address of a search; %%s is its phrase",
            )
        return subparser

    add_command("import", _run_import, reads_data=True)
    harvest_parser = add_command("harvest", _harvest, harvests=True)
    harvest_parser.add_argument("business_type", nargs="?")
    harvest_parser.add_argument("country", nargs="?")
    harvest_parser.add_argument(
        "max_cities", nargs="?", type=int, default=DEFAULT_CITIES
    )
    harvest_parser.add_argument(
        "--webhook",
        help=f"send the scored leads here, with the secret in ${WEBHOOK_SECRET_ENV_VAR}",
    )
    add_command("resume", _run_resume, harvests=True)
    batch_parser = add_command("batch", _run_batch, harvests=True)
    batch_parser.add_argument(
        "--unstarted",
        action="store_true",
        help="leave the jobs in the ledger for resume",
    )
    add_command("supervise", _run_supervise, harvests=True)
    add_command("stop", _run_stop).add_argument("job_ids", nargs="+", type=int)
    add_command("deliver", _run_deliver).add_argument(
        "--webhook", required=True, help=f"its secret is in ${WEBHOOK_SECRET_ENV_VAR}"
    )
    add_command("index", _index, reads_data=True)
    for lookup_parser in (
        add_command("search", _run_search, reads_data=True),
        add_command("screen", _run_screen, reads_data=True),
    ):
        lookup_parser.add_argument(
            "--indexed",
            action="store_true",
            help="read the search index instead of the list",
        )
    add_command("backlog", _run_backlog, reads_data=True)
    add_command("clean", _run_clean)
    score_files_parser = add_command("score-files", _run_score_files)
    score_files_parser.add_argument("source", help="folder of raw CSV files")
    score_files_parser.add_argument(
        "output", help="folder to replace with the scored CSV"
    )
    add_command("prospect", _run_prospect, reads_data=True)
    refresh_parser = add_command("refresh", _run_refresh, reads_data=True)
    refresh_parser.add_argument(
        "--fetch",
        action="store_true",
        help="first fetch the websites that have no capture",
    )
    refresh_parser.add_argument(
        "--max-page-bytes",
        type=int,
        default=MAX_PAGE_BYTES,
        help="give up on longer pages",
    )
    add_command("publish", _run_publish)
    add_command("serve", _run_serve, reads_data=True)
    add_command("changes", _run_changes)
    export_parser = add_command("export", _run_export)
    export_parser.add_argument("output", help="folder to replace with the export")
    for name in (
        "search",
        "priority",
        "spin",
        "start-date",
        "end-date",
        "sort-by",
        "sort-order",
    ):
        export_parser.add_argument(f"--{name}")
    for name in ("min-score", "max-score"):
        export_parser.add_argument(f"--{name}", type=float)
    export_parser.add_argument(
        "--literal-search",
        action="store_true",
        help="do not read --search as a regular expression",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return int(args.run(LeadStore(spark or build_session(), args.store), args))
    except Exception:
        log.exception("the command failed")
        return int(ExitCode.ERROR)
