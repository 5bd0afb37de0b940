"""Test that estimates stay within their error bounds and models beat a majority-class baseline on held-out leads."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadmill.operators import estimates, learning
from leadmill.plans.learning import train_business_type_model, train_lead_quality_model
from leadmill.queries import insights
from leadmill.sources.inputs import read_table
from tests.brute_force import clean_text
from tests.support import as_if_large, rows


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "sf0.1"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list, {("all", ""): records(data_dir, "raw_leads")})
    for lead in groups["all", ""]:
        groups["country", clean_text(lead["country"])].append(lead)
    actual = rows(insights.approx_distinct_contacts(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*group, len(leads)) for group, leads in groups.items()
    )
    for scope, country, _, *approx_counts in actual:
        for column, approx_count in zip(
            ("business_name", "email", "phone"), approx_counts
        ):
            exact_count = len(
                {clean_text(lead[column]) for lead in groups[scope, country]} - {""}
            )
            assert abs(approx_count - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


@pytest.mark.parametrize("partitions", [1, 9])
def test_frequent_contacts_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir, partitions
):
    with as_if_large(spark):
        actual = rows(
            estimates.find_frequent_contacts(
                read_table(spark, data_dir, "raw_leads").repartition(partitions)
            )
        )
    for field in ("email", "phone", "website"):
        exact_counts = Counter(
            filter(
                None,
                (clean_text(lead[field]) for lead in records(data_dir, "raw_leads")),
            )
        )
        total = exact_counts.total()
        reported = {
            contact: (non_empty_count, lead_count)
            for name, contact, non_empty_count, lead_count in actual
            if name == field
        }
        assert {
            contact
            for contact, lead_count in exact_counts.items()
            if lead_count >= 0.002 * total
        } <= set(reported)
        for contact, (non_empty_count, lead_count) in reported.items():
            assert non_empty_count == total
            assert (
                exact_counts[contact]
                >= 0.001 * total
                >= abs(lead_count - exact_counts[contact])
            )


def test_duration_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    business_types = {
        job["job_id"]: (job["business_type"] or "").strip().lower()
        for job in records(data_dir, "scrape_jobs")
    }
    events = sorted(
        records(data_dir, "run_events"), key=lambda event: -event["event_seq"]
    )
    timestamps = {
        (event["run_id"], event["city_index"], event["event_type"]): event["ts"]
        for event in events
    }
    durations = defaultdict(list)
    for (run_id, city_index, event_type), start in timestamps.items():
        end = timestamps.get((run_id, city_index, "city_done"))
        if (
            event_type == "city_start"
            and city_index is not None
            and end is not None
            and end >= start
        ):
            durations[business_types.get(run_id, "")].append(
                (end - start).total_seconds()
            )
    actual = rows(insights.approx_city_durations(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (business_type, len(values)) for business_type, values in durations.items()
    )
    for business_type, count, *quantiles in actual:
        sorted_durations = sorted(durations[business_type])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count), count)
            assert (
                sorted_durations[min_rank - 1]
                <= value
                <= sorted_durations[max_rank - 1]
            )


def assert_beats_baseline(result, max_error_ratio):
    predictions = rows(result.predictions)
    train_label_counts = Counter(
        label for _, split, label, _, _ in predictions if split == "train"
    )
    held_out = [
        (label, predicted)
        for _, split, label, predicted, _ in predictions
        if split == "test"
    ]
    model_errors = sum(label != predicted for label, predicted in held_out)
    baseline_errors = sum(
        label != train_label_counts.most_common(1)[0][0] for label, _ in held_out
    )
    assert train_label_counts.total() >= 1000
    assert model_errors <= max_error_ratio * baseline_errors
    assert all(
        predicted in train_label_counts and 0 <= probability <= 1
        for _, _, _, predicted, probability in predictions
    )
    expected = (
        train_label_counts.total(),
        len(held_out),
        1 - model_errors / len(held_out),
        1 - baseline_errors / len(held_out),
    )
    assert tuple(result.report) == pytest.approx(expected)


def test_business_type_model_beats_baseline_without_data_leakage(
    spark, data_root, store
):
    raw_df = read_table(spark, str(data_root / "sf0.01"), "raw_leads")
    result = train_business_type_model(raw_df, store)
    assert_beats_baseline(result, 0.6)

    examples_df = learning.build_business_type_examples(raw_df.repartition(5))
    masked_df = examples_df.withColumn(
        "known_type",
        F.when(F.col("split") == "train", F.col("known_type")).otherwise("x"),
    )
    output_columns = ("seq", "predicted_type", "confidence")
    for model in (
        learning.BusinessTypeModel.load(spark, result.model_path),
        learning.BusinessTypeModel.fit(masked_df),
    ):
        assert rows(model.predict(examples_df), *output_columns) == rows(
            result.predictions, *output_columns
        )


def test_lead_quality_model_beats_baseline_without_data_leakage(
    spark, data_root, store
):
    saved_df = read_table(spark, str(data_root / "sf0.01"), "saved_leads")
    result = train_lead_quality_model(saved_df, store)
    assert_beats_baseline(result, 0.7)

    examples_df = learning.build_lead_quality_examples(
        saved_df.drop("lead_score", "contact_completeness").repartition(5)
    )
    output_columns = ("seq", "predicted_priority", "hot_probability")
    refitted_model = learning.LeadQualityModel.fit(examples_df.where("split = 'train'"))
    for model in (learning.LeadQualityModel.load(result.model_path), refitted_model):
        assert rows(model.predict(examples_df), *output_columns) == rows(
            result.predictions, *output_columns
        )


@pytest.mark.parametrize("label", [None, "Warm"])
def test_models_handle_unlabeled_and_single_class_data(
    spark, awkward_dir, store, label
):
    label_col = F.lit(label).cast("string")
    raw_df = read_table(spark, awkward_dir, "raw_leads").withColumn(
        "business_type", label_col
    )
    saved_df = read_table(spark, awkward_dir, "saved_leads").withColumn(
        "priority", label_col
    )
    assert set(
        rows(train_business_type_model(raw_df, store).predictions, "predicted_type")
    ) == {label and label.lower()}
    predictions = rows(
        train_lead_quality_model(saved_df, store).predictions,
        "predicted_priority",
        "hot_probability",
    )
    assert set(predictions) == {(label, label and 0.0)}
