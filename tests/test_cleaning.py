"""Test lead cleaning, scoring and reporting against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from leadmill.operators import browse, cleaning, reports
from leadmill.operators.browse import LeadFilter, LeadSort, browse_leads
from leadmill.operators.scoring import ScoringRules
from leadmill.plans.cleaning import clean_and_score
from leadmill.plans.dashboard import publish_dashboard, read_dashboard
from tests.awkward import lead, add_sequential_ids
from tests.support import create_df, rows

# Synthetic leads.
LEADS = add_sequential_ids(
    "seq",
    [
        lead(
            "Alpha Gym",
            phone="0101",
            website="a.test",
            email="a@a.test",
            instagram="i",
            facebook="f",
            linkedin="l",
        ),
        lead(" Alpha Gym ", phone="0102"),
        lead("Beta Spa", phone="0103", email="a@a.test"),
        lead("Gamma Cafe", phone="0103"),
        lead("Delta Deli", phone="0101", email="d@d.test"),
        lead("Echo Bar", email="d@d.test"),
        lead(None, phone="0107"),
        lead("Foxtrot Inn", phone="0107"),
        lead("Alpha Gym", "R2", phone="0101", email="a@a.test", instagram="i"),
        lead("alpha gym", phone="0", website="None", email="nan"),
        lead("Golf Club", phone=" 0 ", website="golf.test"),
        lead("Hotel Hub", website="hub.test", email="h@hub.test", facebook="f"),
        lead("Iris Salon", website="iris.test", instagram="i", linkedin="l"),
    ],
)


@pytest.fixture(scope="module")
def raw(spark):
    return create_df(spark, "raw_leads", LEADS[::-1]).repartition(3)


@pytest.fixture(scope="module")
def ranked(raw):
    return cleaning.rank_by_score(cleaning.clean_leads(raw))


def test_deduplicated_leads_are_scored_and_ranked(ranked):
    assert rows(
        ranked, "id", "seq", "lead_score", "contact_completeness", "priority"
    ) == [
        (0, 1, 100, 100.0, "Hot"),
        (1, 9, 70, 50.0, "Hot"),
        (2, 12, 65, 50.0, "Warm"),
        (3, 11, 40, 33.33, "Warm"),
        (4, 13, 35, 50.0, "Cold"),
        (5, 4, 20, 16.67, "Cold"),
        (6, 10, 0, 0.0, "Cold"),
    ]


def test_lead_can_be_duplicate_of_lead_dropped_in_later_step(raw):
    assert rows(
        cleaning.audit_duplicates(raw).where("outcome != 'kept'"),
        "seq",
        "outcome",
        "lost_to",
    ) == [
        (2, "same_name", 1),
        (3, "same_email", 1),
        (5, "same_phone", 1),
        (6, "same_email", 5),
        (7, "no_name", None),
        (8, "same_phone", 7),
    ]


def test_computes_lead_stats_and_charts(ranked):
    assert rows(reports.compute_lead_stats(ranked)) == [
        (True, None, 7, 2, 2, 3, 47.1, 42.9)
    ]
    chart_rows = rows(reports.compute_lead_charts(ranked), "chart", "ord", "leads")
    assert [lead_count for _, _, lead_count in chart_rows] == [2, 4, 0, 1] + [
        2,
        2,
        3,
    ] + [2, 2, 0, 2, 1]


@pytest.mark.parametrize(
    ("scores", "mean"),
    [
        ([0.25], 0.3),
        ([0.35], 0.4),
        ([-0.45], -0.5),
        ([0.1, 0.2], 0.2),
        ([0.0499999], 0.0),
        ([1e20, 3e20], 2e20),
    ],
)
def test_means_are_exact_and_round_half_away_from_zero(spark, scores, mean):
    schema = "lead_score DOUBLE, contact_completeness DOUBLE, priority STRING"
    leads_df = create_df(
        spark,
        schema,
        [dict(lead_score=score, contact_completeness=0.0) for score in scores],
    )
    assert rows(reports.compute_lead_stats(leads_df), "avg_score") == [mean]


@pytest.mark.parametrize(
    ("where", "sort", "ids"),
    [
        (LeadFilter(" ALPHA "), LeadSort(), [0, 1, 6]),
        (LeadFilter("g.lf"), LeadSort(), [3]),
        (LeadFilter("g.lf", literal_search=True), LeadSort(), []),
        (LeadFilter(min_score=40, max_score=70), LeadSort("unknown", "ASC"), [3, 2, 1]),
        (LeadFilter(), LeadSort("priority", "sideways"), [2, 3, 0, 1, 4, 5, 6]),
    ],
)
def test_browse_filters_and_sorts_leads(ranked, where, sort, ids):
    actual_df = browse_leads(
        ranked.withColumn("seq", F.col("id")).drop("id"), where, sort
    )
    assert rows(actual_df, "sort_position", "id") == list(enumerate(ids, 1))


@pytest.mark.parametrize("top_rows", [1000, 2])
def test_pagination_returns_each_lead_once_and_clamps_to_last_page(
    ranked, monkeypatch, top_rows
):
    monkeypatch.setattr(browse, "MAX_TOP_ROWS", top_rows)
    pages = [browse.paginate(ranked, page=number, page_size=3) for number in (1, 2, 99)]
    assert [rows(page.leads, "id") for page in pages] == [[0, 1, 2], [3, 4, 5], [6]]
    assert [(page.number, page.total, page.total_pages) for page in pages] == [
        (1, 7, 3),
        (2, 7, 3),
        (3, 7, 3),
    ]
    assert browse.paginate(ranked, LeadFilter("nothing")).total_pages == 1
    assert browse.paginate(ranked.limit(0)).total_pages == 0


@pytest.mark.parametrize(
    "bounds", [{"min_score": -1}, {"max_score": 100.5}, {"min_score": float("nan")}]
)
def test_rejects_out_of_range_score_bounds(bounds):
    with pytest.raises(ValueError, match="between 0 and 100"):
        LeadFilter(**bounds)


def test_applies_custom_scoring_rules_and_fills_defaults_for_legacy_schema(spark):
    schema = "seq BIGINT, business_name STRING, phone STRING, note STRING, owner STRING, rating DOUBLE"
    legacy_df = create_df(spark, schema, [LEADS[0] | {"note": "kept"}])
    scored_df = cleaning.clean_leads(
        legacy_df, rules=ScoringRules({"phone": 3, "email": 4}, hot_from=3)
    )
    assert rows(
        scored_df,
        "spin",
        "note",
        "owner",
        "rating",
        "lead_score",
        "contact_completeness",
        "priority",
    ) == [("Legacy Run", "kept", "", 0.0, 3, 50.0, "Hot")]


def test_job_overwrites_scored_table_unless_input_is_empty(raw, store):
    empty_result = clean_and_score(raw.limit(0), store)
    assert empty_result.summary == ("no_leads", 0, 0, 0, 0, 0)
    assert not store.scored_leads.exists()

    assert clean_and_score(raw.where("seq = 7"), store).summary == ("ok", 1, 0, 0, 0, 0)
    assert clean_and_score(raw, store).summary == ("ok", 13, 7, 2, 2, 3)
    clean_and_score(raw.limit(0), store)
    assert rows(store.scored_leads.read(), "id") == list(range(7))


def test_published_dashboard_snapshot_is_immutable(ranked, store):
    assert read_dashboard(store) is None
    first_snapshot = publish_dashboard(ranked, store)
    publish_dashboard(ranked.where("id < 2"), store)
    for snapshot, lead_count in ((first_snapshot, 7), (read_dashboard(store), 2)):
        assert rows(snapshot.figures.where("label = 'total_leads'"), "amount") == [
            lead_count
        ]
        assert rows(snapshot.first_page, "id") == list(range(lead_count))
