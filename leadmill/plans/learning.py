"""Jobs that train a model, save it in the store, score every lead and report holdout accuracy."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from leadmill.operators.learning import (
    BusinessTypeModel,
    LeadQualityModel,
    build_business_type_examples,
    compute_holdout_accuracy,
    build_lead_quality_examples,
)
from leadmill.sources.store import LeadStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The saved model's path, its stored predictions and the single row from `compute_holdout_accuracy`."""

    model_path: str
    predictions: DataFrame
    report: Row


def _build_training_result(
    model_path: str, predictions_df: DataFrame, label_col: str, prediction_col: str
) -> TrainingResult:
    report = compute_holdout_accuracy(predictions_df, label_col, prediction_col).first()
    log.info("trained %s: %s", model_path, report.asDict())
    return TrainingResult(model_path, predictions_df, report)


def train_business_type_model(raw_df: DataFrame, store: LeadStore) -> TrainingResult:
    """Train a business type classifier on the names and websites in tagged runs, and predict for all named leads."""
    examples_df = build_business_type_examples(raw_df)
    model_path = store.path("business_type_model")
    BusinessTypeModel.fit(examples_df).save(model_path)
    predictions_df = BusinessTypeModel.load(store.spark, model_path).predict(
        examples_df
    )
    predictions_df = predictions_df.select(
        "seq", "split", "known_type", "predicted_type", "confidence"
    )
    return _build_training_result(
        model_path,
        store.table("predicted_types").overwrite(predictions_df),
        "known_type",
        "predicted_type",
    )


def train_lead_quality_model(saved_df: DataFrame, store: LeadStore) -> TrainingResult:
    """Train a classifier on the manually assigned tiers of saved leads, and predict a tier for every lead."""
    examples_df = build_lead_quality_examples(saved_df)
    model_path = store.path("lead_quality_model")
    model = LeadQualityModel.fit(examples_df)
    model.save(model_path)
    predictions_df = model.predict(examples_df)
    predictions_df = predictions_df.select(
        "seq", "split", "known_priority", "predicted_priority", "hot_probability"
    )
    return _build_training_result(
        model_path,
        store.table("suggested_tiers").overwrite(predictions_df),
        "known_priority",
        "predicted_priority",
    )
