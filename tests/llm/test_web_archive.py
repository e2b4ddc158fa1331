import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpora import sort_rows, prose, with_conflicting_columns
from tests.support import make_df, collect_sorted
from waxledger.llm import queries
from waxledger.llm.capture_index import (
    ENTRY_SCHEMA,
    IndexFile,
    look_up_captures,
    url_key,
    write_capture_index,
)
from waxledger.llm.warc_records import (
    Capture,
    CorruptRecordError,
    decode_capture,
    encode_capture,
)
from waxledger.llm.web_archive import read_captures, replay_pages, write_archive

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, some of which contain text that mimics WARC syntax.
PAGES = [
    *(
        (i, f"https://site{i % 7}.example/{i}", f"<p>{prose(i, 30)}</p>")
        for i in range(40)
    ),
    *((i, "http://busy.example/", "<p>Not found</p>") for i in range(40, 70)),
    (70, None, None),
    (71, "http://ü.example/日本 語", ""),
    (
        72,
        "no scheme\r\nWARC-Type: revisit",
        "WARC/1.1\r\nContent-Length: 3\r\n\r\né\x00\r\n\r\n",
    ),
    (73, "http://long.example/", prose(73, 300_000)),
    (None, "http://anonymous.example/", "<p>Not found</p>"),
    (None, "http://anonymous.example/only", "<p>Only here</p>"),
    *[(74, "http://twice.example/", "<p>Twice</p>")] * 2,
]


class ReadCountingFile:
    def __init__(self, data: bytes):
        self._data, self.reads = pa.BufferReader(data), 0

    def read_at(self, length: int, offset: int) -> bytes:
        self.reads += 1
        return self._data.read_at(length, offset)


def urls(spark, *values):
    return make_df(spark, [(url,) for url in values], "url string")


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(make_df(spark, PAGES, PAGE_SCHEMA))


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive")
    write_archive(
        pages,
        str(path),
        datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
        file_bytes=4_000,
        block_lines=4,
    )
    return path


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    keys_by_url = {
        "HTTPS://user:pw@WWW.Blog.example.org:443/A?y=2&x=1#top": "org,example,blog)/a?x=1&y=2",
        " http://example.org:8080": "org,example:8080)/",
        "example.org/a b@c\n": "org,example)/a%20b@c%20",
        "http://[::1]:81/": "[::1]:81)/",
        None: ")/",
    }
    assert (
        dict(urls(spark, *keys_by_url).select("url", url_key("url")).collect())
        == keys_by_url
    )


def test_duplicate_payloads_become_revisits_of_max_page_id(pages, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        (max_page_id,) = sort_rows(
            (other_id,) for other_id, _, text in PAGES if (text or "") == (html or "")
        )[-1]
        type_and_reference = (
            ("response", None) if page_id == max_page_id else ("revisit", max_page_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_sorted(read_captures(pages, str(archive)), *columns) == sort_rows(
        expected
    )


def test_replay_restores_original_html(spark, pages, archive):
    expected = sort_rows((page_id, html or "") for page_id, _, html in PAGES)
    assert (
        collect_sorted(replay_pages(pages, str(archive)), "page_id", "html") == expected
    )
    urls_df = urls(
        spark,
        "https://www.anonymous.example",
        "http://aaa/",
        "http://site0.example/1",
        "http://zzz/",
    )
    assert collect_sorted(replay_pages(urls_df, str(archive))) == [
        (None, "http://anonymous.example/", "<p>Not found</p>")
    ]


def test_warc_files_can_be_read_sequentially_without_index(archive):
    headers = []
    for path in archive.glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall("\r\n(.+?): ([^\r]*)", header.decode())))
            remaining = remaining[int(headers[-1]["Content-Length"]) + 4 :]
    assert sum(header["WARC-Type"] != "warcinfo" for header in headers) == len(PAGES)
    assert {header["WARC-Date"] for header in headers} == {"2024-05-06T07:08:09Z"}
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids


def test_lookup_reads_at_most_two_blocks_and_hot_url_spans_files(spark, tmp_path):
    rows = [(f"{'hot' if i % 3 else i}.example", i, "", "f", i, 1) for i in range(900)]
    files_df = write_capture_index(
        make_df(spark, rows, ENTRY_SCHEMA),
        str(tmp_path),
        "2024",
        block_lines=5,
        file_blocks=40,
    )
    assert files_df.filter("last = 'example,hot)/'").count() >= 3
    captures_df = look_up_captures(
        urls(spark, "hot.example", "3.example", "4.example"), str(tmp_path)
    )
    assert collect_sorted(captures_df, "page_id") == [
        (i,) for i in range(900) if i % 3 or i == 3
    ]

    name = files_df.filter("'example,30)/' BETWEEN first AND last").first().file
    file = ReadCountingFile((tmp_path / name).read_bytes())
    assert (
        len(
            list(
                IndexFile(file, (tmp_path / f"{name}.idx").read_bytes()).entries(
                    "example,30)/"
                )
            )
        )
        == 1
    )
    assert file.reads <= 2


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(1, "a", "é"), (2, "b", "é"), (3, "c", "abc"), (4, "d", "abc")],
        PAGE_SCHEMA,
    )
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=3)
    captures_df = read_captures(pages_df, str(tmp_path))
    assert collect_sorted(captures_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_rejects_payload_with_digest_mismatch():
    with pytest.raises(CorruptRecordError):
        decode_capture(
            encode_capture(
                Capture(1, "a", "response", 1, "WRONG", None, None, b"x"), "2024"
            )
        )


def test_sample_matches_reference_sql(spark, sample_dir, as_if_large):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert collect_sorted(queries.archived_pages(spark, sample_dir)) == sort_rows(
        expected
    )
