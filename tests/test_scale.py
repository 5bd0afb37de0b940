"""Scalability tests for physical plans, data skew, and the code paths used for large inputs."""

import random
import re
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from leadmill.core import buckets, keyed
from leadmill.core.graphs import connected_components
from leadmill.core.keyed import skew_aware_join
from leadmill.core.numbering import (
    add_row_numbers,
    add_row_numbers_for_subset,
    add_row_numbers_per_key,
)
from leadmill.core.overlap import meanwhile
from leadmill.core.scratch import session_settings
from leadmill.operators import cleaning, progress, reports, requests, sites
from leadmill.operators.browse import LeadFilter
from leadmill.operators.crawl import breadth_first_search
from leadmill.operators.listings import listing_outcomes
from leadmill.operators.saved import lookup_lead_ids
from leadmill.operators.searches import latest_feeds
from leadmill.plans.cleaning import clean_history
from leadmill.plans.dashboard import publish_saved_list
from leadmill.plans.history import import_history
from leadmill.queries import dashboard, dashboard_sql, progress_sql, streams_sql
from leadmill.sources.inputs import read_saved_leads, read_table
from tests.support import (
    as_if_large,
    assert_same_rows,
    get_final_plan,
    create_df,
    rows,
    count_shuffled_rows,
    run_sql,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame in which one third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 24).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, -1, None], ids=["matched", "unmatched", "null"])
def test_skew_aware_join_distributes_hot_key_and_matches_plain_join(
    spark, crowded, how, hot_key
):
    leads_df = crowded.withColumn(
        "key", F.when(F.col("key") == 0, hot_key).otherwise(F.col("key"))
    )
    lookup_df = spark.range(0, 90_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )

    def get_partition_sizes_and_checksum(joined_df):
        checksum = F.bit_xor(F.xxhash64(*joined_df.columns)).alias("checksum")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), checksum)
            .collect()
        )
        return [stats.rows for stats in partition_stats], reduce(
            xor, (stats.checksum for stats in partition_stats)
        )

    with as_if_large(spark):
        sizes, checksum = get_partition_sizes_and_checksum(
            skew_aware_join(leads_df, lookup_df, ["key"], how)
        )
        plain_sizes, plain_checksum = get_partition_sizes_and_checksum(
            leads_df.join(lookup_df, "key", how)
        )
    assert (sum(sizes), checksum) == (sum(plain_sizes), plain_checksum)
    assert max(sizes) < 20_000


@pytest.mark.parametrize("pieces", [1, 10_000])
def test_hot_keys_are_detected_from_preaggregated_counts(crowded, pieces):
    counts_df = crowded.groupBy("key", F.col("id") % pieces).count()
    assert keyed.hot_keys(counts_df, "key", "count") == {
        0: pytest.approx(8 / 3, rel=0.2)
    }


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_row_numbering_distributes_skewed_sort_key(spark, crowded):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_numbers(crowded, [F.desc("key"), "id"], "number", start=1)
        numbered_per_key_df = add_row_numbers_per_key(
            crowded, "key", [F.desc("id")], "number"
        )
    expected_ids = sorted(
        range(90_000), key=lambda row_id: (-row_id if row_id % 3 else 0, row_id)
    )
    assert rows(numbered_df, "number", "id") == list(enumerate(expected_ids, 1))
    assert (
        max(rows(numbered_df.groupBy(F.spark_partition_id()).count(), "count")) < 20_000
    )
    assert rows(numbered_per_key_df.where("key = 0"), "number", "id") == list(
        enumerate(range(89_997, -1, -3), 1)
    )
    assert rows(
        numbered_per_key_df.where("key > 0").select("number").distinct(), "number"
    ) == [1]


@pytest.mark.parametrize(
    ("min_hot_rows", "max_hot_keys", "shuffles_by_run", "shuffles_by_rule"),
    [(10_000, 1000, 1, 0), (1, 1000, 1, 3), (1, 0, 0, 3)],
    ids=["no hot run", "a hot run", "too many hot runs"],
)
def test_only_skewed_runs_require_a_shuffle_per_deduplication_rule(
    spark,
    data_dir,
    monkeypatch,
    min_hot_rows,
    max_hot_keys,
    shuffles_by_run,
    shuffles_by_rule,
):
    monkeypatch.setattr(keyed, "MIN_HOT_ROWS", min_hot_rows)
    monkeypatch.setattr(keyed, "MAX_HOT_KEYS", max_hot_keys)
    scored_df = cleaning.clean_leads(read_table(spark, data_dir, "raw_leads"))
    plan = get_final_plan(scored_df)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan
            )
        )
        == shuffles_by_rule
    )
    assert plan.count("Exchange ") == shuffles_by_run + shuffles_by_rule
    assert_same_rows(
        scored_df.collect(), run_sql(streams_sql.STREAM_RESCORE, data_dir)[1]
    )


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1 << 21, 1000), (128, 3000), (1, 20_000)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    candidate_ids = rows(
        keyed.prefilter_by_keys(
            spark.range(20_000),
            "id",
            spark.range(2_000_000).selectExpr("id % 1000 AS key"),
        ),
        "id",
    )
    assert candidate_ids[:1000] == list(range(1000)) and len(candidate_ids) <= most_kept


@pytest.mark.parametrize(("step", "most_shuffled"), [(1000, 100), (3, 7000)])
def test_anti_join_avoids_shuffling_unmatched_rows(spark, step, most_shuffled):
    df = spark.range(5000).selectExpr("id", "nullif(id, 1) AS key")
    with as_if_large(spark):
        unmatched_df = keyed.anti_join_keys(df, spark.range(0, 5000, step).toDF("key"))
        assert count_shuffled_rows(unmatched_df) < most_shuffled
    assert rows(unmatched_df, "id") == [
        row_id for row_id in range(5000) if row_id % step
    ]


def test_tail_log_supports_large_limits(spark):
    events_df = create_df(
        spark,
        "run_events",
        [dict(run_id=1, event_seq=n, event_type="log") for n in range(6000)],
    )
    assert rows(
        progress.tail_log(events_df, limit=5000), "line_no", "event_seq"
    ) == list(enumerate(range(1000, 6000), 1))


def test_subset_row_numbering_avoids_global_sort(spark):
    seq_df = spark.range(-150_000, 150_000, 3).toDF("seq")
    for subset_df in (
        spark.range(60_000, 60_002),
        spark.range(30_000, 30_004, 3).toDF("seq"),
    ):
        seq_by_id = dict(
            rows(add_row_numbers_for_subset(seq_df, "id", subset_df), "id", "seq")
        )
        assert {60_000, 60_001} <= set(seq_by_id) and len(seq_by_id) < 12_000
        assert all(seq == 3 * row_id - 150_000 for row_id, seq in seq_by_id.items())


def test_published_list_supports_predicate_pushdown_and_shuffle_free_lookup(
    spark, data_dir, store
):
    published_df = publish_saved_list(read_saved_leads(spark, data_dir), store)
    assert "GreaterThanOrEqual(lead_score,70.0)" in get_final_plan(
        LeadFilter(min_score=70).apply(published_df)
    )
    assert "Exchange" not in get_final_plan(
        lookup_lead_ids(published_df, spark.range(3))
    )


@pytest.mark.parametrize(
    ("table", "operator"),
    [
        ("search_pages", latest_feeds),
        ("listing_pages", listing_outcomes),
        ("site_pages", sites.site_contacts),
        ("site_pages", sites.summarize_pages),
    ],
)
def test_html_is_parsed_in_jvm_and_never_shuffled(spark, data_dir, table, operator):
    plan = get_final_plan(operator(spark.read.parquet(f"{data_dir}/{table}.parquet")))
    assert plan.count("Exchange ") == 1
    assert "html#" not in plan.partition("Partial")[0]
    assert "Python" not in plan


def test_lead_stats_prunes_unused_columns(spark, data_dir):
    scanned_columns = re.search(
        r"FileScan parquet \[(.*?)\]",
        get_final_plan(dashboard.lead_stats(spark, data_dir)),
    )[1]
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "contact_completeness",
        "lead_score",
        "priority",
    ]


@pytest.mark.parametrize(
    ("scores", "mean"),
    [
        ([0.0499999999999], 0.0),
        ([1e30, 3e12, -1e30], 1e12),
        ([1e308, 1e308], 1e308),
        ([1e23, 1e23, -2e23, -1.4], -0.4),
        ([0.1, -5e-324], 0.0),
    ],
)
def test_means_are_exact_at_any_magnitude(spark, scores, mean):
    schema = "lead_score DOUBLE, contact_completeness DOUBLE, priority STRING"
    leads_df = create_df(spark, schema, [{"lead_score": score} for score in scores])
    assert rows(reports.compute_lead_stats(leads_df), "avg_score") == [mean]


def test_timeline_with_small_blocks_matches_reference_sql(spark, data_dir):
    timeline_df = progress.build_status_timeline(
        read_table(spark, data_dir, "run_events"), events_per_block=3
    )
    assert_same_rows(
        timeline_df.collect(), run_sql(progress_sql.RUN_PROGRESS_TIMELINE, data_dir)[1]
    )


def test_pagination_handles_large_offsets_and_multiple_scans(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(requests, "REQUESTS_PER_SCAN", 10)
    monkeypatch.setattr(requests, "MAX_TOP_ROWS", 30)
    with session_settings(spark, NO_COALESCE_CONF):
        pages = dashboard.serve_lead_pages(spark, data_dir).collect()
    assert_same_rows(pages, run_sql(dashboard_sql.SERVE_LEAD_PAGES, data_dir)[1])


def test_background_task_inherits_local_properties_and_propagates_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("asked.by", "the caller")
    with meanwhile(spark, lambda: sc.getLocalProperty("asked.by")) as property_future:
        sc.setLocalProperty("asked.by", None)
    assert property_future.done() and property_future.result() == "the caller"
    with meanwhile(spark, lambda: 1 / 0) as failing_future, pytest.raises(
        ZeroDivisionError
    ):
        failing_future.result()


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = list(range(3000))
    random.Random(3).shuffle(nodes)
    chain, (hub, *spokes) = nodes[:1000], nodes[1000:]
    pairs = [*zip(chain, chain[1:]), *((hub, spoke) for spoke in spokes)]
    edges_df = create_df(
        spark,
        "high BIGINT, low BIGINT",
        (dict(high=max(pair), low=min(pair)) for pair in pairs),
    )
    components = (sorted(chain), sorted(nodes[1000:]))
    assert rows(connected_components(edges_df)) == sorted(
        (node, root) for root, *members in components for node in members
    )


def test_bfs_handles_deep_graph_with_back_edges(spark):
    urls = [f"page{depth:02}" for depth in range(20)]
    links = [
        dict(parent=url, url=target)
        for depth, url in enumerate(urls)
        for target in urls[: depth + 2]
    ]
    seed_df = create_df(spark, "url STRING", [dict(url=urls[0])])
    visited_df = breadth_first_search(
        seed_df, create_df(spark, "parent STRING, url STRING", links)
    )
    assert rows(visited_df, "url", "depth", "parent") == list(
        zip(urls, range(20), [None, *urls])
    )


@pytest.mark.parametrize(
    ("starts", "expected"), [([], []), (["a"], [("a", 0), ("b", 1)])]
)
def test_bfs_stops_at_first_empty_frontier(spark, monkeypatch, starts, expected):
    original_pick = buckets.BucketKeyFilter.pick
    frontiers = []

    def track_pick(frontier_filter, links_df):
        frontiers.append(frontier_filter)
        assert len(frontiers) <= len(expected)
        return original_pick(frontier_filter, links_df)

    monkeypatch.setattr(buckets.BucketKeyFilter, "pick", track_pick)
    links_df = create_df(
        spark,
        "parent STRING, url STRING",
        [dict(parent="a", url="b"), dict(parent="b", url="a")],
    )
    visited_df = breadth_first_search(
        create_df(spark, "url STRING", [dict(url=url) for url in starts]), links_df
    )
    assert rows(visited_df, "url", "depth") == expected


def test_sorting_large_history_does_not_recompute_cleaning(spark, store, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)
    original_score_leads = cleaning.score_leads
    counting_udf = F.udf(
        lambda score: evaluation_count.add(1) or score, "int"
    ).asNondeterministic()
    monkeypatch.setattr(
        cleaning,
        "score_leads",
        lambda *args: original_score_leads(*args).withColumn(
            "lead_score", counting_udf("lead_score")
        ),
    )
    leads = [
        {"seq": seq, "business_name": f"Shop {seq}", "spin": f"run {seq % 3}"}
        for seq in range(30)
    ]
    leads[7]["phone"] = leads[10]["phone"] = "made-up number"
    import_history(create_df(spark, "raw_leads", leads), store)
    with as_if_large(spark):
        ranked_df = clean_history(store).leads
    assert rows(ranked_df, "id", "seq") == list(
        enumerate([7, *(seq for seq in range(30) if seq not in (7, 10))])
    )
    assert evaluation_count.value == 29
