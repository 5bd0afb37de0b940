"""Queries that ingest and export lead lists as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.plans.cleaning import parse_and_quarantine_files, score_files
from leadmill.schemas import INPUT_TABLES, SCORED_COLUMNS
from leadmill.sources import lead_files
from leadmill.sources.csv_output import read_csv, write_csv
from leadmill.sources.inputs import read_documents, read_table
from leadmill.sources.store import LeadStore


def _load_lead_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    files = read_documents(spark, data_dir, "lead_files").where(F.col("kind") == kind)
    return parse_and_quarantine_files(files, LeadStore.in_scratch(spark))


def check_lead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file is empty or malformed, along with its lead count and missing columns."""
    files = read_documents(spark, data_dir, "lead_files")
    return lead_files.summarize_files(
        parse_and_quarantine_files(files, LeadStore.in_scratch(spark))
    )


def scan_raw_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the leads from raw files of every schema version into one table of string columns."""
    return lead_files.extract_raw_records(
        _load_lead_files(spark, data_dir, "raw")
    ).drop("extras")


def scan_scored_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the leads from scored files, normalizing column names and values for the dashboard."""
    return lead_files.extract_scored_records(
        _load_lead_files(spark, data_dir, "scored")
    )


def fill_other_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-added columns of raw files, filling nulls with 0 in numeric columns and '' elsewhere."""
    return lead_files.extract_extra_cells(
        lead_files.parse_files(read_documents(spark, data_dir, "lead_files"))
    )


def score_lead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score all raw files as a single history, and write the scored CSV."""
    store = LeadStore.in_scratch(spark)
    result = score_files(
        read_documents(spark, data_dir, "lead_files"), store, store.path("scored_csv")
    )
    return result.leads.select("file_id", "row_no", "id", *SCORED_COLUMNS)


def write_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw history as CSV for downstream tools, then read it back and return it."""
    raw_leads = read_table(spark, data_dir, "raw_leads")
    output_dir = LeadStore.in_scratch(spark).path("raw_csv")
    write_csv(raw_leads, output_dir)
    return read_csv(spark, output_dir, INPUT_TABLES["raw_leads"])
