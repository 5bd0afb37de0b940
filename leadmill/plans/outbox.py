"""Send stored payloads in waves (batches), committing each wave's receipts before starting the next."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.core.scratch import materialize
from leadmill.sources.store import LeadStore
from leadmill.sources.web import RECEIPT_SCHEMA, Webhook, post_payloads

# Maximum payloads per connection in one wave. This bounds how many payloads are resent after a crash.
PAYLOADS_PER_CONNECTION = 32

_RECEIPTS = f"{RECEIPT_SCHEMA}, pass_no INT, destination STRING"


def _hash_destination(webhook: Webhook) -> Column:
    """Hash the webhook URL, since it may contain a secret."""
    return F.lit(sha256(webhook.url.encode()).hexdigest())


def _read_webhook_rows(
    webhook: Webhook, store: LeadStore, table_name: str, schema: str
) -> DataFrame:
    df = store.table(table_name).read_or_empty(schema)
    return df.where(F.col("destination") == _hash_destination(webhook)).drop(
        "destination"
    )


def get_receipts(
    payloads_df: DataFrame, store: LeadStore, webhook: Webhook
) -> DataFrame:
    """Return this webhook's stored receipts for the payloads, each with its `pass_no`. Nothing is sent."""
    receipts_df = _read_webhook_rows(webhook, store, "receipts", _RECEIPTS)
    return receipts_df.join(payloads_df, "payload_id", "left_semi").select(
        *receipts_df.columns
    )


class DeliveryPass:
    """One attempt to send the stored payloads that have no receipt for a webhook. Failed requests also get receipts.

    Passes are numbered per webhook, starting at 1. A pass with pending payloads is recorded before any are sent.
    """

    def __init__(
        self, payloads_df: DataFrame, store: LeadStore, webhook: Webhook
    ) -> None:
        self._payloads = payloads_df
        self._store = store
        self._webhook = webhook
        self._wave_size = PAYLOADS_PER_CONNECTION * webhook.connections_on(store.spark)
        receipts_df = _read_webhook_rows(webhook, store, "receipts", _RECEIPTS)
        self._pending = materialize(
            payloads_df.select("chunk_no", "payload_id").join(
                receipts_df, "payload_id", "left_anti"
            )
        )
        self.number = (
            _read_webhook_rows(
                webhook, store, "delivery_passes", "destination STRING"
            ).count()
            + 1
        )
        pass_record_df = self._pending.agg(
            F.count("*").alias("payloads"), F.localtimestamp().alias("started_at")
        )
        store.table("delivery_passes").append(
            self._labelled(pass_record_df.where(F.col("payloads") > 0))
        )

    def waves(self, size: int | None = None) -> list[range]:
        """Return ascending ranges of `size` chunk numbers that cover all pending payloads."""
        size = size or self._wave_size
        wave_indexes = (
            self._pending.select(F.floor(F.col("chunk_no") / size)).distinct().collect()
        )
        return [
            range(index * size, (index + 1) * size) for (index,) in sorted(wave_indexes)
        ]

    def send(self, chunk_range: range) -> None:
        """Send the pending payloads in the chunk range and commit their receipts.

        Ranges larger than the default wave size are split, which bounds the number of request bodies per task.
        """
        if len(chunk_range) <= self._wave_size:
            self._send_wave(chunk_range)
            return
        for wave in self.waves():
            if overlap := range(
                max(wave.start, chunk_range.start), min(wave.stop, chunk_range.stop)
            ):
                self._send_wave(overlap)

    def _send_wave(self, chunk_range: range) -> None:
        in_wave = F.col("chunk_no").between(chunk_range.start, chunk_range.stop - 1)
        pending_df = self._payloads.where(in_wave).join(
            self._pending.where(in_wave), "payload_id", "left_semi"
        )
        self._store.table("receipts").append(
            self._labelled(post_payloads(pending_df, self._webhook))
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "pass_no": F.lit(self.number),
                "destination": _hash_destination(self._webhook),
            }
        )
