"""Tests for HTTP fetching. Endpoints are stubbed, so no test accesses the network."""

import io
import time
import urllib.error
import urllib.request
import uuid
from email.message import Message
from urllib.response import addinfourl

import pytest

from rosterflow.sources.http import FetchLimits, fetch_and_store, http_get
from tests.support import collect_dicts, make_df

URL = "https://api.example/users"


def requests(spark, count: int):
    return make_df(
        spark,
        ({"request_id": request_id, "url": URL} for request_id in range(count)),
        "request_id long, url string",
    )


def mock_http_get(monkeypatch, outcome) -> list:
    """Patch ``urlopen`` to return or raise ``outcome``, and return a list that records each call's timeout."""
    timeouts = []

    def fake_urlopen(request, timeout):
        timeouts.append(timeout)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return timeouts


def test_failed_requests_are_recorded_without_failing_the_job(spark, tmp_path):
    def fake_endpoint(request_id: int, url: str, timeout: float) -> tuple[int, str]:
        if request_id == 0:
            raise TimeoutError(f"after {timeout}")
        if request_id == 1:
            raise ConnectionError("refused")
        return (503, "") if request_id == 2 else (200, "Zoë")

    responses_df = fetch_and_store(
        requests(spark, 4),
        str(tmp_path),
        fake_endpoint,
        FetchLimits(timeout_seconds=2.5),
    )
    assert responses_df.orderBy("request_id").select(
        "status", "body", "timed_out", "error_text"
    ).collect() == [
        (None, None, True, "TimeoutError: after 2.5"),
        (None, None, False, "ConnectionError: refused"),
        (503, "", False, None),
        (200, "Zoë", False, None),
    ]


def test_each_request_is_sent_once_across_batches_reads_and_runs(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_endpoint(request_id: int, url: str, timeout: float) -> tuple[int, str]:
        (calls_dir / f"{request_id}-{uuid.uuid4()}").touch()
        return 200, str(uuid.uuid4())

    path = str(tmp_path / "replies")
    limits = FetchLimits(tasks=2, calls_per_file=5)
    first_run = collect_dicts(
        fetch_and_store(requests(spark, 25), path, fake_endpoint, limits), "request_id"
    )
    second_run = collect_dicts(
        fetch_and_store(requests(spark, 30), path, fake_endpoint, limits), "request_id"
    )
    assert second_run[:25] == first_run and len(second_run) == 30
    assert sorted(
        int(marker_file.name.partition("-")[0]) for marker_file in calls_dir.iterdir()
    ) == list(range(30))


def test_concurrent_requests_are_limited(spark, tmp_path):
    def fake_endpoint(request_id: int, url: str, timeout: float) -> tuple[int, str]:
        start = time.time()
        time.sleep(0.05)
        return 200, f"{start} {time.time()}"

    responses_df = fetch_and_store(
        requests(spark, 60),
        str(tmp_path),
        fake_endpoint,
        FetchLimits(tasks=2, calls_per_task=3),
    )
    intervals = [tuple(map(float, row.body.split())) for row in responses_df.collect()]
    assert (
        1
        < max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 6
    )


@pytest.mark.parametrize(
    ("charset", "body"), [("latin-1", b"Zo\xeb"), ("no-such-charset", "Zoë".encode())]
)
def test_body_decoding_uses_declared_charset_with_utf8_fallback(
    monkeypatch, charset, body
):
    headers = Message()
    headers["Content-Type"] = f"application/json; charset={charset}"
    timeouts = mock_http_get(
        monkeypatch, addinfourl(io.BytesIO(body), headers, URL, 200)
    )
    assert http_get(1, URL, 3.0) == (200, "Zoë")
    assert timeouts == [3.0]


def test_http_error_status_is_returned_as_response(monkeypatch):
    mock_http_get(
        monkeypatch,
        urllib.error.HTTPError(
            URL, 429, "Too Many Requests", Message(), io.BytesIO(b"wait")
        ),
    )
    assert http_get(1, URL, 3.0) == (429, "wait")


def test_connect_and_read_timeouts_raise_timeout_error(monkeypatch):
    mock_http_get(monkeypatch, urllib.error.URLError(TimeoutError()))
    with pytest.raises(TimeoutError):
        http_get(1, URL, 3.0)
    mock_http_get(monkeypatch, addinfourl(io.BytesIO(b"slow"), Message(), URL, 200))
    with pytest.raises(TimeoutError):
        http_get(1, URL, 0.0)


def test_non_http_url_is_rejected():
    with pytest.raises(ValueError, match="not an HTTP URL"):
        http_get(1, "file:///made/up", 3.0)
