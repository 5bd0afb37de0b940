"""Serialize ranked leads into JSON webhook payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators.scoring import tier_count_columns
from leadmill.schemas import SCORED_COLUMNS, SCORED_HEADERS

LEADS_PER_PAYLOAD = 500

_COUNT_COLUMNS = ("total_leads", "hot_leads", "warm_leads", "cold_leads")


def _finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    return F.when(F.abs(number) < float("inf"), number)


def build_payloads(
    ranked_leads: DataFrame, leads_per_payload: int = LEADS_PER_PAYLOAD
) -> DataFrame:
    """Build one `payload` per chunk of consecutive ids, containing its leads in id order and their tier counts.

    Ids are unique, so no chunk exceeds `leads_per_payload`. `payload_id` depends only on the content,
    so a receiver can use it as an idempotency key when a retried task sends a payload twice.
    """
    dtypes = dict(ranked_leads.dtypes)
    fields = (
        (
            _finite_or_null(F.col(name)) if dtypes[name] == "double" else F.col(name)
        ).alias(SCORED_HEADERS.get(name, name))
        for name in SCORED_COLUMNS
    )
    seq = F.col("seq") if "seq" in dtypes else F.lit(None).cast("bigint")
    chunks = ranked_leads.groupBy(
        F.floor(F.col("id") / leads_per_payload).alias("chunk_no")
    ).agg(
        F.count("*").alias("total_leads"),
        *tier_count_columns(),
        F.min_by(seq, "id").alias("first_seq"),
        F.max_by(seq, "id").alias("last_seq"),
        F.sort_array(F.collect_list(F.struct("id", F.struct(*fields).alias("lead"))))[
            "lead"
        ].alias("leads"),
    )
    return (
        chunks.withColumn(
            "payload",
            F.to_json(
                F.struct(*_COUNT_COLUMNS, "leads"), {"ignoreNullFields": "false"}
            ),
        )
        .withColumn("payload_id", F.concat_ws("-", "chunk_no", F.sha2("payload", 256)))
        .drop("leads")
    )
