"""Tests for webhook payloads, delivery and page fetching. Endpoints, secrets and pages are fake; no network is used."""

import email
import io
import json
import urllib.error
import urllib.request
import urllib.response
import uuid

import pytest
from pyspark.sql import functions as F

from leadmill.functions.charsets import decode_response
from leadmill.operators.payloads import build_payloads
from leadmill.plans import delivery, outbox, sites
from leadmill.plans.cleaning import clean_and_score
from leadmill.plans.outbox import DeliveryPass
from leadmill.queries.cleaning import build_webhook_payloads
from leadmill.queries.cleaning_sql import CLEAN_AND_SCORE
from leadmill.schemas import SCORED_HEADERS
from leadmill.sources.inputs import read_table
from leadmill.sources.store import LeadStore
from leadmill.sources.web import (
    PageTooLargeError,
    Webhook,
    fetch_pages,
    http_get,
    http_post,
)
from tests.awkward import lead, add_sequential_ids, site_page
from tests.support import create_df, rows, run_sql


@pytest.fixture
def calls(tmp_path):
    """Return two functions: one records its arguments from any process, the other lists the recorded calls."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    return (
        lambda *args: (calls_dir / uuid.uuid4().hex).write_text(json.dumps(args)),
        lambda: [json.loads(path.read_text()) for path in calls_dir.iterdir()],
    )


@pytest.fixture
def scored(spark, awkward_dir, store):
    return clean_and_score(read_table(spark, awkward_dir, "raw_leads"), store).leads


def test_payloads_round_trip_to_scored_leads(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    columns, leads = run_sql(f"FROM ({CLEAN_AND_SCORE}) ORDER BY id", data_dir)
    keys = [SCORED_HEADERS.get(name, name) for name in columns[2:]]
    chunks = [leads[start : start + 500] for start in range(0, len(leads), 500)]
    payloads = rows(build_webhook_payloads(spark, data_dir))
    assert len(payloads) == len(chunks) > 1
    for chunk_no, (chunk, (*metadata, payload)) in enumerate(zip(chunks, payloads)):
        tiers = [row[-1] for row in chunk]
        counts = {"total_leads": len(chunk)} | {
            f"{t.lower()}_leads": tiers.count(t) for t in ("Hot", "Warm", "Cold")
        }
        assert metadata == [chunk_no, *counts.values(), chunk[0][0], chunk[-1][0]]
        assert json.loads(payload) == counts | {
            "leads": [dict(zip(keys, row[2:])) for row in chunk]
        }


def test_special_characters_and_non_finite_numbers_serialize_to_valid_json(scored):
    non_finite_col = F.when(F.col("id") == 0, float("nan")).otherwise(float("-inf"))
    (payload,) = rows(
        build_payloads(scored.withColumn("contact_completeness", non_finite_col)),
        "payload",
    )
    leads = json.loads(payload)["leads"]
    assert [lead["address"] for lead in leads] == [
        address for _, address in rows(scored, "id", "address")
    ]
    assert {lead["Contact Completeness %"] for lead in leads} == {None}


def test_payloads_are_sent_once_and_failures_are_recorded_without_retry(
    scored, store, calls
):
    record_call, get_calls = calls

    def fake_sender(url, body, headers, timeout):
        record_call(url, headers, timeout)
        response = [200, 500, 201, TimeoutError(), 202, ConnectionError()][
            int(headers["X-Chunk-No"])
        ]
        if isinstance(response, Exception):
            raise response
        return response

    webhook = Webhook(
        "https://hooks.test/", "made-up secret", fake_sender, connections=2
    )
    for _ in range(2):
        receipts_df = delivery.deliver(
            delivery.prepare_payloads(scored.where("id < 11"), store, 2), store, webhook
        )
        assert rows(receipts_df, "chunk_no", "total_leads", "status", "outcome") == [
            (0, 2, 200, "delivered"),
            (1, 2, 500, "rejected"),
            (2, 2, 201, "delivered"),
            (3, 2, None, "timeout"),
            (4, 2, 202, "rejected"),
            (5, 1, None, "error"),
        ]
    assert sorted(headers["Idempotency-Key"] for _, headers, _ in get_calls()) == rows(
        receipts_df.distinct(), "payload_id"
    )
    assert {
        (url, h["Content-Type"], h["X-Webhook-Secret"], timeout)
        for url, h, timeout in get_calls()
    } == {("https://hooks.test/", "application/json", "made-up secret", 30)}
    assert "made-up secret" not in repr(webhook)
    assert "X-Webhook-Secret" not in Webhook("https://hooks.test/", "").headers()


def test_delivery_is_tracked_per_webhook(scored, store):
    payloads = delivery.prepare_payloads(scored, store)
    for url, status in (("https://one.test/", 200), ("https://two.test/", 500)):
        webhook = Webhook(url, sender=lambda *args, status_code=status: status_code)
        assert rows(delivery.deliver(payloads, store, webhook), "status") == [status]


def test_resume_sends_only_payloads_without_receipts(
    spark, scored, store, calls, monkeypatch
):
    record_call, get_calls = calls
    webhook = Webhook(
        "https://hooks.test/",
        sender=lambda url, body, headers, _: record_call(headers["X-Chunk-No"]) and 200,
    )
    original_send = DeliveryPass.send

    def send_or_crash(delivery_pass, chunks):
        if chunks.start >= 4:
            raise InterruptedError
        original_send(delivery_pass, chunks)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeliveryPass, "send", send_or_crash)
        delivery.deliver(
            delivery.prepare_payloads(scored.where("id < 6"), store, 1),
            store,
            webhook,
            2,
        )
    assert len(get_calls()) == 4
    for _ in range(2):
        receipts_df = delivery.resume_delivery(LeadStore(spark, store.root), webhook)
        assert rows(receipts_df, "chunk_no", "pass_no") == [
            (0, 1),
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 2),
            (5, 2),
        ]
    assert sorted(get_calls()) == [[str(chunk_no)] for chunk_no in range(6)]


def test_large_payload_range_is_sent_and_committed_in_batches(
    scored, store, monkeypatch
):
    original_post, batches = outbox.post_payloads, []

    def spy_post(pending_df, webhook):
        batches.append(
            (
                rows(pending_df, "chunk_no"),
                outbox.get_receipts(payloads, store, webhook).count(),
            )
        )
        return original_post(pending_df, webhook)

    monkeypatch.setattr(outbox, "PAYLOADS_PER_CONNECTION", 2)
    monkeypatch.setattr(outbox, "post_payloads", spy_post)
    payloads = delivery.prepare_payloads(scored.where("id < 8"), store, 1)
    webhook = Webhook("https://hooks.test/", sender=lambda *args: 200, connections=1)
    DeliveryPass(payloads, store, webhook).send(range(1, 7))
    assert batches == [([1], 0), ([2, 3], 1), ([4, 5], 3), ([6], 5)]


@pytest.mark.parametrize(
    ("body", "content_type", "expected"),
    [
        (b"\x80", 'text/html;CHARSET = "Windows-1252"; x=y', ("windows-1252", "€")),
        (b"\xc3\xa9\xff", "text/html; charset=utf8mb4", ("utf-8", "é\ufffd")),
        (b"", "text/html; charset=utf8mb4", ("utf-8", "")),
        (b"\xe9", "text/html; charset=", ("iso-8859-1", "é")),
        (b"\xe9", None, ("iso-8859-1", "é")),
        (b"abcd", "text/html; charset=base64", ("utf-8", "abcd")),
        (rb"\ud800", "text/html; charset=unicode_escape", ("utf-8", r"\ud800")),
    ],
)
def test_decode_response_tolerates_invalid_charsets_and_bytes(
    body, content_type, expected
):
    assert decode_response(body, content_type) == expected


def test_ingested_responses_are_added_to_known_pages(spark, store):
    responses = [
        (1, "a", "hi@a.test".encode("utf-16le"), "text/html; charset=UTF-16LE"),
        (2, "b", None, None),
    ]
    responses = spark.createDataFrame(
        responses, "page_id BIGINT, url STRING, body BINARY, content_type STRING"
    )
    assert rows(sites.ingest_responses(responses, store), "charset", "email") == [
        (None, ""),
        ("utf-16le", "hi@a.test"),
    ]
    assert rows(
        sites.get_known_pages(create_df(spark, "site_pages", []), store), "html"
    ) == [None, "hi@a.test"]


def test_oversized_page_keeps_status_and_reports_error(spark):
    def fake_fetcher(url, timeout):
        raise PageTooLargeError(200, 5)

    ((_, status, html, error),) = rows(
        fetch_pages(
            create_df(spark, "url STRING", [{"url": "https://a.test"}]), fake_fetcher
        )
    )
    assert (status, html) == (200, None) and "longer than 5 bytes" in error


def test_sites_are_fetched_once_and_restart_skips_loaded_pages(spark, store, calls):
    record_call, get_calls = calls

    def fake_fetcher(url, timeout):
        record_call(url, timeout)
        return {
            "https://new.test": (200, "a@new.test"),
            "https://down.test": (404, ""),
        }[url]

    websites = [
        "https://new.test",
        " https://new.test",
        "https://down.test",
        "https://known.test",
        "bad",
        "nan",
        None,
    ]
    leads_df = create_df(
        spark,
        "raw_leads",
        add_sequential_ids("seq", [dict(website=website) for website in websites]),
    )
    captured_pages = [
        site_page("https://known.test", ""),
        *[site_page("https://down.test", None)] * 2,
    ]
    pages_df = create_df(
        spark, "site_pages", add_sequential_ids("page_id", captured_pages)
    )

    fetched_df = sites.fetch_missing_sites(
        leads_df, pages_df, store, fake_fetcher, waves=2
    )
    for _ in range(2):
        assert rows(fetched_df) == [
            ("bad", 1, 0, None, None),
            ("https://down.test", 1, 2, 404, ""),
            ("https://new.test", 2, 0, 200, "a@new.test"),
        ]
    assert rows(sites.fetch_missing_sites(leads_df, pages_df, store, fake_fetcher)) == [
        ("bad", 1, 1, None, None)
    ]
    assert sorted(get_calls()) == [
        [url, 15] for url in ("bad", "bad", "https://down.test", "https://new.test")
    ]
    assert len(set(rows(sites.get_known_pages(pages_df, store), "page_id"))) == 7


def test_refresh_contacts_fills_only_missing_fields_and_is_idempotent(spark, store):
    lead_to_enrich = lead("Rises", website="https://a.test", facebook="own")
    leads = [lead("Best", phone="1", instagram="i"), lead_to_enrich, lead("Last")]
    clean_and_score(
        create_df(spark, "raw_leads", add_sequential_ids("seq", leads)), store
    )
    html = 'hi@a.test <a href="facebook.com/a"><a href="linkedin.com/a">'
    pages_df = create_df(
        spark,
        "site_pages",
        add_sequential_ids(
            "page_id", [site_page("https://a.test", html), site_page("", html)]
        ),
    )
    for expected_filled in (2, 0):
        refreshed_df = sites.refresh_contacts(
            store.scored_leads.read(), pages_df, store
        )
        assert rows(refreshed_df, "seq", "fields_filled") == [
            (1, 0),
            (2, expected_filled),
            (3, 0),
        ]
        assert rows(
            store.scored_leads.read(),
            "id",
            "seq",
            "email",
            "facebook",
            "has_email",
            "lead_score",
        ) == [
            (0, 2, "hi@a.test", "own", "Yes", 70),
            (1, 1, "", "", "No", 30),
            (2, 3, "", "", "No", 0),
        ]


def test_rebuilding_prospects_keeps_one_archived_page_per_url(spark, store):
    captured_pages = [
        site_page("https://a.test/", "old"),
        site_page("https://a.test/", "<title>A</title>", minutes=1),
    ]
    for _ in range(2):
        sites.build_prospects(
            create_df(
                spark, "site_pages", add_sequential_ids("page_id", captured_pages)
            ),
            store,
            "Hi {company}",
        )
    assert rows(store.table("page_archive").read(), "archive_key", "html") == [
        ("a.test_", "<title>A</title>")
    ]
    assert rows(store.table("page_summaries").read(), "title") == ["A"]
    assert rows(store.table("prospects").read(), "message") == ["Hi A"]


def test_http_get_and_post_handle_redirects_charsets_and_errors(monkeypatch):
    def fake_https_open(handler, request):
        if request.host == "slow.test":
            raise urllib.error.URLError(TimeoutError())
        status = {"gone.test": 404, "moved.test": 302}.get(
            request.host, 201 if request.data else 200
        )
        charset = "utf8mb4" if request.host == "odd.test" else "latin-1"
        headers = email.message_from_string(
            f"Location: https://up.test/\nContent-Type: text/html; charset={charset}"
        )
        body = io.BytesIO(f"é {request.host}".encode("latin-1"))
        response = urllib.response.addinfourl(body, headers, request.full_url, status)
        response.msg = "made up"
        return response

    monkeypatch.setattr(urllib.request, "getproxies", dict)
    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    assert http_get("https://moved.test/", 1) == (200, "é up.test")
    assert http_get("https://gone.test/", 1) == (404, "é gone.test")
    assert http_post("https://up.test/", "{}", {}, 1) == 201
    assert http_post("https://moved.test/", "{}", {}, 1) == 302
    assert http_get("https://odd.test/", 1) == (200, "\ufffd odd.test")
    assert http_post("https://odd.test/", "{}", {}, 1) == 201
    with pytest.raises(PageTooLargeError):
        http_get("https://up.test/", 1, max_bytes=5)
    with pytest.raises(TimeoutError):
        http_post("https://slow.test/", "{}", {}, 1)
    with pytest.raises(ValueError, match="not a web address"):
        http_get("file:///made/up", 1)
