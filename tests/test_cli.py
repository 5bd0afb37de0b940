"""End-to-end CLI tests, from an empty store to a CSV export."""

import json

import pytest

from leadmill.cli import main
from leadmill.plans.dashboard import read_dashboard
from leadmill.queries.dashboard_sql import SEARCH_LEADS
from tests.support import assert_same_rows, rows, run_sql


@pytest.fixture
def run(spark, store):
    return lambda *args: main([*map(str, args), "--store", store.root], spark)


def test_ad_hoc_harvest_to_export_end_to_end(run, store, awkward_dir, tmp_path, capsys):
    assert run("import", "--data", awkward_dir) == 0
    assert run("harvest", "gym", "velmora", 2, "--data", awkward_dir, "--quick") == 0
    summary = json.loads(capsys.readouterr().out)
    assert summary["cleaned_leads"] == store.scored_leads.read().count()
    assert run("refresh", "--data", awkward_dir) == 0
    assert run("publish") == 0
    assert run("changes") == 0
    assert store.lead_changes.read().count() == summary["cleaned_leads"]
    assert rows(
        read_dashboard(store).figures.where("label = 'total_leads'"), "amount"
    ) == [summary["cleaned_leads"]]

    assert (
        run(
            "export",
            tmp_path / "export",
            "--search",
            "iron",
            "--min-score",
            70,
            "--sort-by",
            "business_name",
        )
        == 0
    )
    (export_path,) = (tmp_path / "export").glob("*.csv")
    names = [line.split(",")[0] for line in export_path.read_text().splitlines()]
    assert names == ["Business Name", "Iron Gym", "Golf Club"]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("batch", "job_report"),
        ("prospect", "prospects"),
        ("backlog", "backlog"),
        ("serve", "served_pages"),
        ("search", "search_matches"),
        ("screen", "screened_leads"),
    ],
)
def test_command_populates_output_table(run, store, awkward_dir, command, table):
    assert run(command, "--data", awkward_dir) == 0
    assert not store.table(table).read().isEmpty()


def test_indexed_commands_require_and_use_index(run, store, awkward_dir):
    assert run("screen", "--indexed", "--data", awkward_dir) == 1
    assert run("index", "--data", awkward_dir) == 0
    assert run("search", "--indexed", "--data", awkward_dir) == 0
    assert_same_rows(
        store.table("search_matches").read().collect(),
        run_sql(SEARCH_LEADS, awkward_dir)[1],
    )


def test_exit_codes(run, empty_dir, tmp_path):
    assert run("clean") == 3
    assert run("resume", "--data", empty_dir) == 3
    assert run("publish") == 3
    assert run("deliver", "--webhook", "https://hooks.test/") == 3
    assert run("stop", 1, 2) == 0
    assert run("score-files", tmp_path / "nowhere", tmp_path / "out") == 3
    assert run("harvest", "gym", "--data", empty_dir) == 1
    assert run("export", tmp_path / "out", "--min-score", 101) == 1
