"""Test WARC round trips and check the capture index against a Python sort. All pages and URLs are synthetic."""

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.llm import jobs
from panelkit.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from panelkit.llm.warc import ArchiveConfig, read_archives, write_archives
from panelkit.llm.warc_format import CorruptArchiveError, pack_record, unpack_records
from panelkit.operators.columns import create_small_df
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path):
    large = "é" * 50
    small = "é" * 49 + "x"
    adversarial = "\r\n\r\nWARC/1.1\r\n\x00" * 400_000
    cases = [
        (5, large, -1),
        (-1, large, None),
        (9, large, -1),
        (9, large, -1),
        (None, large, None),
        (2, small, None),
    ]
    cases += [
        (3, small, None),
        (4, None, None),
        (6, "", None),
        (7, adversarial, None),
        (8, adversarial, 7),
    ]
    urls = {2: None, 3: "http://a.example/x y\r\nWARC-Type: forged"}
    pages_df = create_small_df(
        spark,
        [
            (page_id, urls.get(page_id, f"http://a.example/{page_id}"), html)
            for page_id, html, _ in cases
        ],
        PAGE_SCHEMA,
    )
    manifest = write_archives(
        pages_df.selectExpr("*", "1 AS digest"),
        str(tmp_path / "a b"),
        ArchiveConfig(file_bytes=700),
    )
    (tmp_path / "a b" / "abandoned.warc.gz").write_bytes(b"left by a lost executor")
    records = read_archives(manifest, with_payloads=True).collect()

    def make_expected_record(
        page_id: int | None, html: str | None, refers_to: int | None
    ) -> tuple:
        payload = (html or "").encode()
        metadata = (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            refers_to,
        )
        return (
            (*metadata, "response", payload)
            if refers_to is None
            else (*metadata, "revisit", None)
        )

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    actual = Counter(tuple(record[name] for name in columns) for record in records)
    assert actual == Counter(make_expected_record(*case) for case in cases)
    assert {"about:blank", "http://a.example/x%20y%0D%0AWARC-Type:%20forged"} < {
        record.url for record in records
    }
    for record in records:
        gzip_member = Path(unquote(urlparse(record.file).path)).read_bytes()[
            record.offset :
        ][: record.length]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )


def test_truncated_archive_raises():
    record = pack_record({"WARC-Type": "response"}, b"block", level=1)
    assert [block for *_, block in unpack_records(io.BytesIO(record * 2))] == [
        b"block"
    ] * 2
    with pytest.raises(CorruptArchiveError, match="ends inside"):
        list(unpack_records(io.BytesIO(record + record[:-3])))


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com:443/a?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user@blog.example.com:8080": "com,example,blog:8080)/",
        "Not a URL": "not a url",
        None: "",
    }
    urls_df = create_small_df(spark, [[url] for url in expected_keys], "url string")
    assert_same_rows(
        urls_df.select("url", url_key(F.col("url"))), expected_keys.items()
    )


def test_capture_numbering_spans_range_partitions_with_skewed_url(spark, tmp_path):
    rng = random.Random(17)
    start = datetime(2020, 1, 1, tzinfo=UTC)
    sites = [rng.choice([77, rng.randrange(500)]) for _ in range(6_000)]
    urls = enumerate((f"http://s{site}.example/" for site in sites), start=-50)
    rows = [
        (page_id, url, "", start + timedelta(rng.randrange(90)))
        for page_id, url in urls
    ]
    pages_df = create_small_df(
        spark, rows, f"{PAGE_SCHEMA}, seen timestamp"
    ).repartition(5)
    manifest = write_archives(
        pages_df, str(tmp_path), ArchiveConfig(time_column="seen")
    )
    index_pdf = build_capture_index(
        read_archives(manifest).selectExpr("*", "'x' AS position")
    ).toPandas()

    expected = sorted(
        (f"example,s{sites[page_id + 50]})/", f"{captured_at:%Y%m%d%H%M%S}", page_id)
        for page_id, _, _, captured_at in rows
    )
    sorted_pdf = index_pdf.sort_values("position")
    assert (
        list(
            zip(
                sorted_pdf["url_key"],
                sorted_pdf["timestamp"],
                sorted_pdf["page_id"],
                strict=True,
            )
        )
        == expected
    )
    assert list(sorted_pdf["position"]) == list(range(len(rows)))
    assert (
        sorted_pdf["capture_no"] == sorted_pdf.groupby("url_key").cumcount() + 1
    ).all()
    assert (
        sorted_pdf["n_captures"]
        == sorted_pdf.groupby("url_key")["position"].transform("size")
    ).all()


def test_empty_table(spark, tmp_path):
    assert build_capture_index(
        read_archives(
            write_archives(create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path))
        )
    ).isEmpty()


def test_archived_sample_pages_match_source_sizes_and_digests(spark, sample_dir):
    pages = jobs.read_corpus_table(spark, sample_dir, "pages").collect()
    payloads = {page.page_id: page.html.encode() for page in pages}
    expected = [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        for page_id, payload in payloads.items()
    ]
    captures_df = jobs.archived_pages(spark, sample_dir)
    assert_same_rows(
        captures_df.select("page_id", "payload_bytes", "payload_digest"), expected
    )
