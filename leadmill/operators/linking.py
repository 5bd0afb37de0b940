"""Record linkage: group leads that are transitively connected by shared e-mails and phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.graphs import connected_components
from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import materialize
from leadmill.functions.text import trimmed

MIN_PHONE_DIGITS = 7


def link_leads(raw_leads: DataFrame) -> DataFrame:
    """Return each lead's `group_seq` (the lowest `seq` in its connected component) and `group_size`.

    E-mails match case-insensitively and must contain '@'. Phones match on their digits and need at least
    `MIN_PHONE_DIGITS`. A contact's node id is the lowest `seq` that has it. The graph has one edge per pair
    of co-occurring contacts, so a contact shared by a million leads adds no work to `connected_components`.
    """
    email = F.lower(trimmed("email"))
    phone = F.regexp_replace("phone", "[^0-9]+", "")
    contacts = F.array(
        F.when(F.col("email").contains("@"), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    lead_contacts = materialize(
        raw_leads.select("seq", F.explode(contacts).alias("contact")).dropna()
    )
    contact_stats = lead_contacts.groupBy("contact").agg(
        F.min("seq").alias("first"), F.count("*").alias("holders")
    )
    lead_edges = materialize(
        skew_aware_join(
            lead_contacts,
            contact_stats.where(F.col("holders") > 1),
            ["contact"],
            "inner",
        )
        .groupBy("seq")
        .agg(F.max("first").alias("high"), F.min("first").alias("low"))
    )

    components = connected_components(
        lead_edges.where(F.col("high") > F.col("low")).select("high", "low").distinct()
    )
    lead_components = skew_aware_join(
        lead_edges.select("seq", F.col("low").alias("node")), components, ["node"]
    )
    members = materialize(
        lead_components.select("seq", F.coalesce("root", "node").alias("group_seq"))
    )
    members_with_size = skew_aware_join(
        members, members.groupBy("group_seq").count(), ["group_seq"]
    )
    return raw_leads.join(members_with_size, "seq", "left").select(
        "seq",
        F.coalesce("group_seq", "seq").alias("group_seq"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )
