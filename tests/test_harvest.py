"""Tests for link parsing, downloads and the raw zone. None of them access the network."""

import io
import urllib.request
import uuid
from datetime import date, datetime
from urllib.error import HTTPError, URLError

import pytest

from lotledger.plans.harvest import (
    Site,
    harvest_annual,
    harvest_live_site,
    harvest_rolling_workbooks,
)
from lotledger.plans.raw_zone import VersionedZone
from lotledger.reports import Run
from lotledger.sources.pages import parse_table_links
from lotledger.sources.transport import http_get, live_transport, recorded_transport
from lotledger.sources.workbooks import get_harvest_zone
from tests.helpers import figures, get_file_mtimes, make_df, collect_sorted_rows

HOST = "https://deeds.example"


def page(*tables):
    return "".join(
        "<table>" + "".join(f'<a href="{href}">x</a>' for href in table) + "</table>"
        for table in tables
    )


def test_parses_table_links_from_malformed_html(spark):
    html = """<a href="/outside.xls"></table><!-- <table> --><script>"<table><a href='/s.xls'>"</script>
        <TABLE><A title="a > b" HREF='/a.xlsx?x=1&amp;y=&#233;'></A><a>/text.xls</a><a href><a href="/UPPER.XLS">
        <table><a href=http://b.example/b.xls></table><a data-href="/d.xls"></table><table></table>
        <table><a href="/open.xls">"""
    pages_df = make_df(
        spark, [(1, "u", "annual", html), (2, "u", "annual", None)], "listing_pages"
    )
    assert collect_sorted_rows(
        parse_table_links(pages_df), "table_idx", "link_idx", "url"
    ) == [
        (0, 0, f"{HOST}/a.xlsx?x=1&y=é"),
        (0, 1, "http://b.example/b.xls"),
        (1, 0, "http://b.example/b.xls"),
        (3, 0, f"{HOST}/open.xls"),
    ]


def test_keeps_last_successful_download_per_file_name(spark, run):
    html = page(
        ["/summary.xls"],
        ["/1/a.xls", "/2/a.xls", "/3/a.xls", "/stale.xls", "/none.xls"],
    )
    pages_df = make_df(spark, [(1, "u", "annual", html)], "listing_pages")
    statuses = [
        ("summary", 200),
        ("1/a", 200),
        ("2/a", 200),
        ("3/a", 404),
        ("stale", 200),
        ("stale", None),
    ]
    responses = [
        (idx, f"{HOST}/{name}.xls", datetime(2023, 1, 1), status, None, name.encode())
        for idx, (name, status) in enumerate(statuses)
    ]
    site = Site(
        parse_table_links(pages_df),
        recorded_transport(make_df(spark, responses, "http_responses")),
    )

    assert (
        len(collect_sorted_rows(harvest_annual(run, site, skip_tables=0).read())) == 2
    )
    assert collect_sorted_rows(harvest_annual(run, site).read(), "path", "content") == [
        ("raw/a.xls", b"2/a")
    ]
    failures = collect_sorted_rows(
        spark.read.parquet(run.path("reports/job/failed_annual_urls")),
        "outcome",
        "status",
    )
    assert failures == [
        ("http_error", 404),
        ("transport_error", None),
        ("unanswered", None),
    ]


def test_harvest_refuses_to_overwrite_unmanaged_directory(spark, data_dir, tmp_path):
    user_file = tmp_path / "raw/rolling_sales/000000000/rows/kept.xlsx"
    user_file.parent.mkdir(parents=True)
    user_file.write_bytes(b"mine")
    with pytest.raises(FileExistsError, match="raw/rolling_sales"):
        harvest_rolling_workbooks(spark, data_dir, tmp_path)
    assert user_file.read_bytes() == b"mine"


def test_live_harvest_requests_each_url_once_and_keeps_files_during_outage(
    spark, tmp_path
):
    bodies_by_url = {
        "https://a.example/annual": page([], ["/a.xls", "/a.xls", "/gone.xls"]).encode()
        + b"\xff",
        "https://b.example/rolling": page(["/r.xlsx"], ["/other.xlsx"]).encode(),
        "https://a.example/a.xls": b"annual",
        "https://b.example/r.xlsx": b"rolling",
    }

    def fake_get(url):
        (tmp_path / f"{uuid.uuid4()}.call").write_text(url)
        return (
            (200, None, bodies_by_url[url])
            if url in bodies_by_url
            else (None, "refused", None)
        )

    def read_raw_files():
        zones = (
            get_harvest_zone(Run(spark, "check", tmp_path), name)
            for name in ("annual", "rolling_sales")
        )
        return [
            file
            for zone in zones
            for file in collect_sorted_rows(zone.read(), "path", "content")
        ]

    urls = [*list(bodies_by_url)[:2], "https://c.example/annual"]
    lines = [
        "page_id,url,page_kind,html",
        *[f"{idx},{url},{url.rpartition('/')[2]}," for idx, url in enumerate(urls)],
    ]
    (tmp_path / "listing_pages.csv").write_text("\r\n".join(lines))
    assert (
        harvest_live_site(
            spark, tmp_path, tmp_path, live_transport(2, fake_get)
        ).count()
        == 2
    )
    raw_files = read_raw_files()
    assert raw_files == [
        ("raw/a.xls", b"annual"),
        ("raw/rolling_sales/r.xlsx", b"rolling"),
    ]
    calls = sorted(call.read_text() for call in tmp_path.glob("*.call"))
    assert calls == sorted(
        [*bodies_by_url, "https://a.example/gone.xls", "https://c.example/annual"]
    )
    expected = {
        "failed_pages": 1,
        "failed_annual_urls": 1,
        "failed_rolling_sales_urls": 0,
    }
    assert figures(tmp_path, "harvest_live_site") == expected

    failing_transport = live_transport(2, lambda url: (None, "no route to host", None))
    harvest_live_site(spark, tmp_path, tmp_path, failing_transport)
    assert read_raw_files() == raw_files


@pytest.mark.parametrize(
    ("replies", "answer"),
    [
        ([503, "reset", 200], (200, None, b"body")),
        ([404], (404, None, None)),
        (["reset"] * 3, (None, "<urlopen error reset>", None)),
    ],
)
def test_http_get_retries_only_transient_errors(monkeypatch, replies, answer):
    pending = list(replies)

    def fake_urlopen(url, timeout):
        assert url == "https://a.example/a%20b.xls"
        reply = pending.pop(0)
        if reply != 200:
            raise (
                URLError(reply)
                if isinstance(reply, str)
                else HTTPError(url, reply, "", None, None)
            )
        response = io.BytesIO(b"body")
        response.status = reply
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://a.example/a b.xls", pause=0) == answer
    assert not pending


def test_http_get_rejects_file_urls():
    assert http_get("file:///etc/hostname") == (None, "not an HTTP URL", None)


def test_versioned_zone_stores_only_changes_and_resumes_mid_month(spark, run):
    history = [
        (1, b"A"),
        (1, b"A"),
        (1, b"B"),
        (2, b"B"),
        (2, None),
        (3, b"A"),
        (3, b"B"),
        (4, b"B"),
    ]
    rows = [
        (idx, "u", datetime(2023, month, 5), 200, None, body)
        for idx, (month, body) in enumerate(history)
    ]
    responses_df = make_df(spark, rows, "http_responses")
    VersionedZone(run).refresh(responses_df.filter("response_id < 2"))

    zone = VersionedZone(run)
    zone.refresh(responses_df)
    assert collect_sorted_rows(zone.read()) == [("u", 7, 4, datetime(2023, 3, 5), b"B")]
    assert collect_sorted_rows(zone.changed_urls().distinct()) == [
        (date(2023, 1, 1), "u"),
        (date(2023, 3, 1), "u"),
    ]

    mtimes_before = get_file_mtimes(run.root)
    zone.refresh(responses_df)
    assert get_file_mtimes(run.root) == mtimes_before


def test_versioned_zone_applies_late_responses_in_event_time_order(spark, run):
    history = [
        ("u", 2, 1, b"A"),
        ("u", 3, 1, b"A"),
        ("late", 1, 31, b"L"),
        ("u", 2, 15, b"B"),
        ("u", 1, 9, b"A"),
    ]
    rows = [
        (idx, url, datetime(2023, *day), 200, None, body)
        for idx, (url, *day, body) in enumerate(history)
    ]
    for response_count in (2, 5):
        VersionedZone(run).refresh(
            make_df(spark, rows[:response_count], "http_responses")
        )
    zone = VersionedZone(run)
    assert collect_sorted_rows(zone.read()) == [
        ("late", 1, 1, datetime(2023, 1, 31), b"L"),
        ("u", 4, 3, datetime(2023, 3, 1), b"A"),
    ]
    assert (date(2023, 1, 1), "late") in collect_sorted_rows(zone.changed_urls())
