"""HTTP requests made from executors: posting payloads and fetching pages.

The returned DataFrames send their requests on every evaluation, so write them once and read back
the stored rows, as `plans.delivery` and `plans.sites` do. A task that Spark reruns repeats its
requests. Failed requests are recorded, never raised or retried.
"""

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache
from http.client import HTTPResponse

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadmill.functions.charsets import decode_response

# Pickle this module by value so that only the default HTTP clients need leadmill installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (url, body, headers, timeout in seconds) -> HTTP status. Raises TimeoutError on timeout.
Sender = Callable[[str, str, Mapping[str, str], float], int]

# (url, timeout in seconds) -> (HTTP status, html)
Fetcher = Callable[[str, float], tuple[int, str]]

WEBHOOK_TIMEOUT = 30
FETCH_TIMEOUT = 15
FETCHES_PER_TASK = 16

# Default response size limit. Larger responses, such as endless streams, abort the fetch.
MAX_PAGE_BYTES = 32 << 20

RECEIPT_SCHEMA = (
    "chunk_no BIGINT, payload_id STRING, total_leads BIGINT, status INT, outcome STRING"
)

_PAYLOAD_METADATA_COLUMNS = ["chunk_no", "payload_id", "total_leads"]
_PAYLOAD_SCHEMA = (
    "chunk_no BIGINT, payload_id STRING, total_leads BIGINT, payload STRING"
)


class PageTooLargeError(ValueError):
    """Raised when a response body exceeds the size limit. `status` holds the HTTP status code."""

    def __init__(self, status: int, max_bytes: int) -> None:
        super().__init__(f"the page is longer than {max_bytes} bytes")
        self.status = status


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects: a redirected POST would drop its body, leak the secret to another host and still appear delivered."""

    def redirect_request(self, *args) -> None:
        return None


@cache
def _build_opener(method: str) -> urllib.request.OpenerDirector:
    return urllib.request.build_opener(
        *([_NoRedirectHandler] if method == "POST" else [])
    )


def _open_request(
    opener: urllib.request.OpenerDirector,
    request: urllib.request.Request,
    timeout: float,
) -> HTTPResponse:
    if request.type not in ("http", "https"):
        raise ValueError(f"not a web address: {request.full_url}")
    try:
        return opener.open(request, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        return error_response
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise error.reason from None
        raise


def post_with_opener(
    opener: urllib.request.OpenerDirector,
    url: str,
    body: str,
    headers: Mapping[str, str],
    timeout: float,
) -> int:
    """POST using `opener`, e.g. for a proxy, without reading the response body. Bind `opener` to get a `Sender`."""
    with _open_request(
        opener,
        urllib.request.Request(url, body.encode(), dict(headers), method="POST"),
        timeout,
    ) as response:
        return response.status


def http_post(url: str, body: str, headers: Mapping[str, str], timeout: float) -> int:
    """POST using urllib and return the HTTP status. This is the default `Sender`."""
    return post_with_opener(_build_opener("POST"), url, body, headers, timeout)


def http_get(
    url: str, timeout: float, max_bytes: int = MAX_PAGE_BYTES
) -> tuple[int, str]:
    """Fetch a page using urllib and `decode_response` (the default `Fetcher`). HTTP errors are returned, not raised."""
    with _open_request(
        _build_opener("GET"),
        urllib.request.Request(url, headers={"User-Agent": "leadmill"}),
        timeout,
    ) as response:
        body = response.read(max_bytes + 1)
        if len(body) > max_bytes:
            raise PageTooLargeError(response.status, max_bytes)
        return (
            response.status,
            decode_response(body, response.headers.get("Content-Type"))[1],
        )


@dataclass(frozen=True)
class Webhook:
    """Webhook endpoint configuration. `connections` limits concurrent requests and defaults to one per core."""

    url: str
    secret: str | None = field(default=None, repr=False)
    sender: Sender = http_post
    timeout: float = WEBHOOK_TIMEOUT
    connections: int | None = None

    def connections_on(self, spark: SparkSession) -> int:
        """Return the number of tasks that send requests concurrently."""
        return self.connections or spark.sparkContext.defaultParallelism

    def headers(self) -> dict[str, str]:
        """Return the headers shared by all requests."""
        return {"Content-Type": "application/json"} | (
            {"X-Webhook-Secret": self.secret} if self.secret else {}
        )


def post_payloads(payloads: DataFrame, webhook: Webhook) -> DataFrame:
    """POST each payload and return a receipt with its `status` and `outcome`: 'delivered', 'rejected', 'timeout' or 'error'.

    Each request sends the payload ID in the Idempotency-Key header and the chunk number in X-Chunk-No.
    """
    url = webhook.url
    send = webhook.sender
    timeout = webhook.timeout
    shared_headers = webhook.headers()

    def post_payload(
        chunk_no: int, payload_id: str, body: str
    ) -> tuple[int | None, str]:
        headers = shared_headers | {
            "Idempotency-Key": payload_id,
            "X-Chunk-No": str(chunk_no),
        }
        try:
            status = int(send(url, body, headers, timeout))
        except TimeoutError:
            return None, "timeout"
        except Exception:
            return None, "error"
        return status, "delivered" if status in (200, 201) else "rejected"

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python string can take up to four times its encoded size, so convert only one body at a time.
        for batch in filter(len, batches):
            requests = zip(batch["chunk_no"], batch["payload_id"], batch["payload"])
            statuses, outcomes = zip(
                *(
                    post_payload(*(value.as_py() for value in request))
                    for request in requests
                )
            )
            receipts = batch.select(_PAYLOAD_METADATA_COLUMNS).append_column(
                "status", pa.array(statuses, pa.int32())
            )
            yield receipts.append_column(
                "outcome", pa.array(outcomes, batch["payload_id"].type)
            )

    num_connections = webhook.connections_on(payloads.sparkSession)
    partitioned_df = payloads.to(StructType.fromDDL(_PAYLOAD_SCHEMA)).repartition(
        num_connections, "chunk_no"
    )
    return partitioned_df.mapInArrow(post_partition, RECEIPT_SCHEMA)


def fetch_pages(
    urls_df: DataFrame,
    fetcher: Fetcher = http_get,
    timeout: float = FETCH_TIMEOUT,
    threads_per_task: int = FETCHES_PER_TASK,
) -> DataFrame:
    """Fetch each row's `url` and add `status` and `html`, or the error in `failure` if the fetch fails.

    On failure, `status` is also null unless the page exceeded the size limit.
    Fetching is I/O-bound, so each task runs `threads_per_task` requests concurrently.
    """

    def fetch_url(url: str) -> tuple[int | None, str | None, str | None]:
        try:
            status, html = fetcher(url, timeout)
            return int(status), html, None
        except Exception as error:
            return (
                error.status if isinstance(error, PageTooLargeError) else None,
                None,
                ascii(error),
            )

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pages are far larger than their URLs, so yield them in chunks of a few hundred.
        chunk_size = threads_per_task * 32
        with ThreadPoolExecutor(threads_per_task) as pool:
            for chunk in (
                batch.iloc[start : start + chunk_size]
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                # All threads share one iterator, so a slow site blocks only the thread fetching it.
                pending_urls = iter(chunk["url"].tolist())
                thread_results = pool.map(
                    lambda urls: {url: fetch_url(url) for url in urls},
                    [pending_urls] * threads_per_task,
                )
                pages_by_url = {
                    url: page
                    for result in thread_results
                    for url, page in result.items()
                }
                responses = [pages_by_url[url] for url in chunk["url"]]
                yield chunk.join(
                    pd.DataFrame(
                        responses,
                        chunk.index,
                        ["status", "html", "failure"],
                        dtype=object,
                    )
                )

    partitioned_df = urls_df.repartition(
        urls_df.sparkSession.sparkContext.defaultParallelism, "url"
    )
    return partitioned_df.mapInPandas(
        fetch_partition,
        f"{urls_df.schema.toDDL()}, status INT, html STRING, failure STRING",
    )
