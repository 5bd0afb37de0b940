"""Keyed streaming state that retains only the events needed for each run's status, log and history entry."""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leadmill.operators.progress import MAX_LOG_LINES, get_logged_event_types

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Serialize events as JSON so pandas cannot round numbers or shift timestamps.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_STATE_EVENT_COLUMNS = ("event_seq", "kind", "event")
_OUTPUT_SCHEMA = "run_id BIGINT, run_leads BIGINT, events STRING"
_STATE_SCHEMA = "event_seq ARRAY<BIGINT>, kind ARRAY<STRING>, event ARRAY<STRING>, cities ARRAY<BIGINT>, run_leads BIGINT"


def compact_run_events(events: DataFrame) -> DataFrame:
    """For each run with new events, return `run_leads` and the `events` needed to derive the rest of `run_monitor`.

    Retains the run's first event, the latest event of each type and the last `MAX_LOG_LINES` log events. An evicted
    event is never needed again, regardless of arrival order. The state also stores one sequence number per finished
    city so that duplicate events are not counted twice. The same retention rule is applied map-side, so few of a
    busy run's events are shuffled to the task that holds its state.
    """
    logged_types = get_logged_event_types()
    event_type = F.col("event_type")

    def deduplicate_and_sort(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.drop_duplicates(["run_id", "event_seq"]).sort_values(
            "event_seq", ascending=False
        )

    def should_retain(latest_first: pd.DataFrame) -> pd.Series:
        is_log_line = latest_first["kind"].isin(logged_types)
        in_log_tail = is_log_line & (
            is_log_line.groupby(latest_first["run_id"]).cumsum() <= MAX_LOG_LINES
        )
        return (
            in_log_tail
            | ~latest_first.duplicated(["run_id", "kind"])
            | ~latest_first.duplicated("run_id", keep="last")
        )

    def prefilter_events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in map(deduplicate_and_sort, batches):
            yield batch[should_retain(batch) | (batch["kind"] == "city_done")]

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        *columns, stored_city_seqs, run_leads = state.get if state.exists else ([], 0)
        retained = (
            [
                pd.DataFrame(dict(zip(_STATE_EVENT_COLUMNS, columns))).assign(
                    run_id=key[0]
                )
            ]
            if columns
            else []
        )
        seen_city_seqs = set(stored_city_seqs)
        for batch in map(deduplicate_and_sort, batches):
            newly_finished = batch[
                (batch["kind"] == "city_done")
                & ~batch["event_seq"].isin(seen_city_seqs)
            ]
            seen_city_seqs.update(newly_finished["event_seq"].tolist())
            run_leads += int(newly_finished["leads"].sum())
            merged = deduplicate_and_sort(
                pd.concat([*retained, batch.drop(columns="leads")], ignore_index=True)
            )
            retained = [merged[should_retain(merged)]]
        state.update(
            (
                *(retained[0][name].tolist() for name in _STATE_EVENT_COLUMNS),
                sorted(seen_city_seqs),
                run_leads,
            )
        )
        events_json = ",".join(retained[0]["event"])
        yield pd.DataFrame(
            {
                "run_id": [key[0]],
                "run_leads": [run_leads],
                "events": [f"[{events_json}]"],
            }
        )

    serialized = events.select(
        "run_id",
        "event_seq",
        F.when(event_type.isin(*logged_types, "business_progress"), event_type)
        .otherwise("other")
        .alias("kind"),
        F.zeroifnull("city_leads_count").cast("bigint").alias("leads"),
        F.to_json(F.struct(*events.columns), _JSON_OPTIONS).alias("event"),
    )
    by_run = serialized.mapInPandas(prefilter_events, serialized.schema).groupBy(
        "run_id"
    )
    compacted = by_run.applyInPandasWithState(
        update_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return compacted.withColumn(
        "events",
        F.from_json("events", f"array<{events.schema.simpleString()}>", _JSON_OPTIONS),
    )
