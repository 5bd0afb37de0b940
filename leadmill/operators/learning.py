"""Two small classifiers that fill in missing lead labels: the business type and the manually assigned priority."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.core.keyed import first_row_per_key, skew_aware_join
from leadmill.core.scratch import materialize
from leadmill.functions.text import cleaned
from leadmill.operators.saved import parse_priority
from leadmill.schemas import CONTACT_COLUMNS, PRIORITIES

# Names whose length is a multiple of this are held out, so all records of a business fall in the same split.
HOLDOUT_MODULUS = 5

# Pseudo-count added to the denominator of a token's confidence, which penalizes rare tokens.
SMOOTHING = 4

_BIAS_TOKEN = ""


def _assign_split(label_col: str) -> Column:
    is_held_out = F.length("business_name") % HOLDOUT_MODULUS == 0
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def compute_holdout_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the test `accuracy` and the baseline of always predicting the majority training label."""
    is_test = F.col("split") == "test"
    per_label = predictions.groupBy(label_col).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & (F.col(label_col) == F.col(prediction_col))).alias(
            "correct"
        ),
    )
    baseline_correct = F.max_by(
        "test_rows", F.when(F.col("train_rows") > 0, F.struct("train_rows", label_col))
    )
    return per_label.agg(
        F.zeroifnull(F.sum("train_rows")).alias("train_rows"),
        F.zeroifnull(F.sum("test_rows")).alias("test_rows"),
        F.try_divide(F.sum("correct"), F.sum("test_rows")).alias("accuracy"),
        F.try_divide(baseline_correct, F.sum("test_rows")).alias("baseline_accuracy"),
    )


def build_business_type_examples(raw_leads: DataFrame) -> DataFrame:
    """Return the named leads with cleaned name and website, a nullable `known_type` label and their `split`."""
    known_type = F.nullif(F.lower(cleaned("business_type")), F.lit(""))
    inputs = (cleaned(name).alias(name) for name in ("business_name", "website"))
    examples = raw_leads.select("seq", *inputs, known_type.alias("known_type")).where(
        F.col("business_name") != ""
    )
    return examples.withColumn("split", _assign_split("known_type"))


def _text_features() -> Column:
    """Explode a lead's name and website into distinct tokens, plus the bias token that every lead has."""
    tokens = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "business_name", "website")),
        F.lit(r"[\p{L}\p{M}]+"),
        0,
    )
    return F.explode(F.array_append(F.array_distinct(tokens), _BIAS_TOKEN)).alias(
        "clue"
    )


@dataclass(frozen=True)
class BusinessTypeModel:
    """A decision list (Yarowsky, 1994) that predicts the business type from a lead's highest-confidence token.

    The model is a table with one rule per token. Training is an aggregation and scoring is a join, so
    neither the vocabulary nor the number of types has to fit on one machine.
    """

    rules: DataFrame

    SCHEMA = "clue STRING, predicted_type STRING, confidence DOUBLE"

    @classmethod
    def fit(cls, examples: DataFrame) -> "BusinessTypeModel":
        """Fit on the 'train' rows, deduplicated so that each business counts once."""
        training = examples.where(F.col("split") == "train")
        businesses = training.select(
            "business_name", "website", "known_type"
        ).distinct()
        counts = (
            businesses.select(_text_features(), "known_type")
            .groupBy("clue", "known_type")
            .count()
        )
        rules = counts.groupBy("clue").agg(
            F.max_by("known_type", F.struct("count", "known_type")).alias(
                "predicted_type"
            ),
            (F.max("count") / (F.sum("count") + SMOOTHING)).alias("confidence"),
        )
        # Prune rules that are less confident than the majority-class prior, so they never override it.
        prior_confidence = (
            businesses.groupBy("known_type")
            .count()
            .agg(F.max("count") / (F.sum("count") + SMOOTHING))
        )
        return cls(rules.where(F.col("confidence") >= prior_confidence.scalar()))

    def save(self, path: str) -> None:
        """Write the model as a Parquet table, overwriting any existing one."""
        self.rules.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BusinessTypeModel":
        """Read a saved model."""
        return cls(spark.read.schema(cls.SCHEMA).parquet(path))

    def predict(self, leads: DataFrame) -> DataFrame:
        """Add `predicted_type` and `confidence` to leads with cleaned text. Both are null if the model has no rules."""
        prediction = F.struct("predicted_type", "confidence").alias("vote")
        fallback = self.rules.where(F.col("clue") == _BIAS_TOKEN).select(prediction)
        token_rules = self.rules.where(F.col("clue") != _BIAS_TOKEN)
        matches = skew_aware_join(
            leads.select("seq", _text_features()), token_rules, ["clue"], "inner"
        )
        best_matches = first_row_per_key(
            matches, ["seq"], [F.desc("confidence"), "clue"]
        )
        scored = leads.join(best_matches.select("seq", prediction), "seq", "left")
        return (
            scored.withColumn("vote", F.coalesce("vote", fallback.scalar()))
            .select("*", "vote.*")
            .drop("vote")
        )


def build_lead_quality_examples(saved_leads: DataFrame) -> DataFrame:
    """Return the saved leads with cleaned contacts, their `known_priority` label if valid, and their `split`."""
    contacts = (cleaned(name).alias(name) for name in CONTACT_COLUMNS)
    examples = saved_leads.select(
        "seq", *contacts, parse_priority().alias("known_priority")
    )
    return examples.withColumn("split", _assign_split("known_priority"))


def _contact_features() -> Column:
    """Build binary features: which contacts are present, and whether the e-mail and website match the business name.

    A match suggests that the contact belongs to the business rather than to a third-party platform.
    """
    name_tokens = F.regexp_extract_all(F.lower("business_name"), F.lit("[a-z]{4,}"), 0)

    def contains_name_token(contact_col: str) -> Column:
        return F.exists(name_tokens, lambda token: F.lower(contact_col).contains(token))

    features = [
        *(F.col(name) != "" for name in CONTACT_COLUMNS),
        contains_name_token("email"),
        contains_name_token("website"),
    ]
    return F.array(*features).cast("array<double>")


@dataclass(frozen=True)
class LeadQualityModel:
    """A decision tree over binary contact features. `tree` is None if there was no training data."""

    tree: DecisionTreeClassificationModel | None

    @classmethod
    def fit(cls, examples: DataFrame, max_depth: int = 6) -> "LeadQualityModel":
        """Fit on the 'train' rows.

        Rows are pre-aggregated by features and label in one pass. The tree is then trained on at most a few
        thousand weighted rows, and integer weights keep the result deterministic.
        """
        label = F.array_position(F.lit(list(PRIORITIES)), F.col("known_priority")) - 1
        training = examples.where(F.col("split") == "train")
        weighted_examples = materialize(
            training.groupBy(
                _contact_features().alias("traits"), label.alias("label")
            ).count()
        )
        if weighted_examples.isEmpty():
            return cls(None)
        classifier = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=max_depth,
            minWeightFractionPerNode=0.005,
            seed=0,
        )
        return cls(
            classifier.fit(
                weighted_examples.withColumn("features", array_to_vector("traits"))
            )
        )

    def save(self, path: str) -> None:
        """Write the tree, if there is one, overwriting any existing model."""
        if self.tree is not None:
            self.tree.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "LeadQualityModel":
        """Read a saved model."""
        return cls(DecisionTreeClassificationModel.load(path))

    def predict(self, leads: DataFrame) -> DataFrame:
        """Add `predicted_priority` and `hot_probability` to leads with cleaned text. Both are null without a tree."""
        if self.tree is None:
            scored = leads
            priority = F.lit(None).cast("string")
            hot_probability = F.lit(None).cast("double")
        else:
            scored = self.tree.transform(
                leads.withColumn("features", array_to_vector(_contact_features()))
            )
            priority = F.get(F.lit(list(PRIORITIES)), F.col("prediction").cast("int"))
            hot_probability = vector_to_array("probability")[PRIORITIES.index("Hot")]
        return scored.select(
            *leads.columns,
            priority.alias("predicted_priority"),
            hot_probability.alias("hot_probability")
        )
