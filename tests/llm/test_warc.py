from __future__ import annotations

import re
from datetime import UTC, datetime
from hashlib import sha256

import pytest
import zstandard

from streetloom.llm.warc import fetch_records, read_archives, write_archives
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def page(number: int) -> tuple[int, str, str]:
    """Return a synthetic page row that uses the site's shared HTML template."""
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in generate_prose(0, 25).split()
    )
    return (
        number,
        f"http://example.org/{number}",
        f"<html><nav>{menu}</nav><p>{generate_prose(number, 40)}</p></html>",
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("site")
    pages = create_df(
        spark,
        [*map(page, range(1, 300)), (300, "http://example.org/again", page(7)[2])],
        PAGES_SCHEMA,
    )
    return archive_dir, write_archives(
        pages, str(archive_dir), datetime(2024, 2, 5, tzinfo=UTC), file_bytes=60_000
    )


def test_response_and_revisit_records_round_trip(either, tmp_path):
    at_limit = "é" * 50
    below_limit = "x" * 99
    long_text = generate_prose(1, 300_000)
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        (5, at_limit, -3),
        (-3, at_limit, None),
        (-3, at_limit, None),
        (6, at_limit, -3),
        (None, at_limit, -3),
        (7, below_limit, None),
        (8, below_limit, None),
        (9, None, None),
        (10, "", None),
        (11, fake_boundary, None),
        (0, long_text, None),
        (12, long_text, 0),
        *((i, page(1)[2], 20 if i > 20 else None) for i in range(20, 50)),
    ]
    pages = create_df(
        either, [(i, "http://example.org/", html) for i, html, _ in cases], PAGES_SCHEMA
    )
    write_archives(
        with_conflicting_columns(pages, "digest", "payload", "first"), str(tmp_path)
    )

    expected = []
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        stored_payload = payload if original_id is None else None
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                len(payload),
                sha256(payload).hexdigest(),
                stored_payload,
            )
        )
    actual = read_archives(either, str(tmp_path)).drop("url").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_files_have_dictionary_frame_then_one_frame_per_record(site):
    archive_dir, index = site
    records = {}
    for name, offset, length, page_id in collect_sorted(
        index, "file", "offset", "length", "page_id"
    ):
        data = (archive_dir / name).read_bytes()
        assert data[:4] == bytes.fromhex("5d2a4d18")
        dictionary = zstandard.ZstdCompressionDict(
            data[8 : 8 + int.from_bytes(data[4:8], "little")]
        )
        compressed = data[offset : offset + length]
        assert (
            zstandard.get_frame_parameters(compressed).dict_id
            == dictionary.dict_id()
            != 0
        )
        records[page_id] = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
        assert length < 0.6 * len(zstandard.compress(records[page_id]))

    original, revisit = (
        dict(re.findall(r"(?m)^(WARC-\S+): (.*)\r$", records[i].decode()))
        for i in (7, 300)
    )
    assert records[7].startswith(b"WARC/1.1\r\n") and records[7].endswith(
        page(7)[2].encode() + b"\r\n\r\n"
    )
    assert (
        revisit["WARC-Refers-To"]
        == original["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == original["WARC-Date"]
        == "2024-02-05T00:00:00Z"
    )
    assert len(records) == 300


def test_reads_records_by_index_lookup_and_full_scan(spark, site):
    archive_dir, index = site
    fetched_df = fetch_records(index.filter("page_id IN (3, 250)"), str(archive_dir))
    assert collect_sorted(fetched_df, "page_id", "url", "payload") == [
        (*page(i)[:2], page(i)[2].encode()) for i in (3, 250)
    ]
    assert collect_sorted(read_archives(spark, str(archive_dir)), "page_id") == [
        (i,) for i in range(1, 301)
    ]


def test_sanitizes_urls_to_prevent_header_injection(spark, tmp_path):
    write_archives(
        create_df(
            spark,
            [(1, None, "a"), (2, "http://example.org/é x\r\nA: b", "b")],
            PAGES_SCHEMA,
        ),
        str(tmp_path),
    )
    urls = collect_sorted(read_archives(spark, str(tmp_path)), "url")
    assert urls == [("about:blank",), ("http://example.org/%C3%A9%20x%0D%0AA:%20b",)]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        collect_sorted(
            write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
        )
        == []
    )
    assert collect_sorted(read_archives(spark, str(tmp_path))) == []
