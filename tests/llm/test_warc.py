"""Tests for WARC I/O. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import json
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarnworks.llm import warc
from tests.llm.texts import make_prose, table
from tests.rows import index_by_key, collect_dicts

PAGE_SCHEMA = "page_id long, url string, html string"


def make_external_record(record_id: int) -> bytes:
    """Build a record as a third-party writer might, with a payload that resembles a WARC record."""
    block = (
        b"\x1f\x8b\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n"
        + make_prose(500, record_id).encode()
    )
    header = (
        f"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
    )
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def read_file_bytes(path: str) -> bytes:
    return Path(path.removeprefix("file:")).read_bytes()


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_normalisation_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [make_external_record(record_id) for record_id in range(40)]
    raw_archive = b"".join(records)
    sources = {
        "one stream": (gzip.compress(raw_archive), 40),
        "cut anywhere": (
            gzip.compress(raw_archive[:777]) + gzip.compress(raw_archive[777:]),
            40,
        ),
        "empty": (gzip.compress(b""), 0),
        "bad: ends in a record": (gzip.compress(raw_archive[:-50]), 39),
        "bad: no archive": (gzip.compress(records[0] + b"<html>"), 1),
        "bad: wrong length": (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\n"),
            0,
        ),
        "bad: not gzip": (raw_archive, 0),
    }
    for name, (data, _) in sources.items():
        (tmp_path / name).write_bytes(data)
    paths = [f"{tmp_path}/{name}" for name in (*sources, "one stream", "bad: missing")]
    manifest_df = warc.normalise_archives(
        table(spark, zip([*paths, None]), "archive string"), f"{tmp_path}/a b%"
    )

    rows_by_source = {
        Path(row["source"]).name: row for row in collect_dicts(manifest_df)
    }
    assert manifest_df.count() == len(sources) + 1
    for name, row in rows_by_source.items():
        data, expected_count = (
            read_file_bytes(row["archive"]),
            sources.get(name, (b"", 0))[1],
        )
        assert (row["records"], bool(row["error"])) == (
            expected_count,
            name.startswith("bad"),
        )
        assert split_gzip_members(data) == records[:expected_count]
        entries = map(json.loads, read_file_bytes(row["index"]).splitlines())
        assert [
            gzip.decompress(data[e["offset"] :][: e["length"]]) for e in entries
        ] == records[:expected_count]

    entries_df = warc.read_index(manifest_df).filter("record_id = '<urn:x:39>'")
    payloads = [row["payload"] for row in collect_dicts(warc.read_records(entries_df))]
    assert payloads == [records[39].split(b"\r\n\r\n", 1)[1][:-4]] * 2


@pytest.mark.usefixtures("many_tasks")
def test_pages_round_trip_through_warc(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(page_id, f"http://site/{page_id}", large_html) for page_id in range(30)]
    rows += [(29, "http://site/29", large_html), (None, "http://site/none", large_html)]
    rows += [
        (40, None, small_html),
        (41, "http://site/a b\r\nWARC-Type: x", small_html),
        (42, "", None),
    ]
    rows += [
        (43, "u", ""),
        (44, "u", "\r\n\r\nWARC/1.1\r\n😀\x00"),
        (45, "u", make_prose(300_000, 1)),
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )

    archives_df = warc.write_pages(
        pages_df.coalesce(1), f"{tmp_path}/whole", archive_bytes=8000
    )
    assert archives_df.count() > 1
    assert all(
        len(split_gzip_members(read_file_bytes(row.archive))) == 1
        for row in archives_df.collect()
    )
    index_df = warc.read_index(
        warc.normalise_archives(archives_df, f"{tmp_path}/seekable")
    )
    records = collect_dicts(
        warc.resolve_revisits(warc.read_records(index_df), "fields", "payload")
    )

    def summarise_record(record: dict) -> tuple:
        original = record["original"] or record
        fields = record["fields"]
        page_ids = [
            headers.get("warc-page-id")
            for headers in (dict(fields), dict(original["fields"]))
        ]
        return *page_ids, dict(fields)["warc-type"], original["payload"].decode()

    def make_expected_summary(page_id: int | None, html: str | None) -> tuple:
        header_id = None if page_id is None else str(page_id)
        is_revisit = html == large_html and page_id != 29
        return (
            header_id,
            "29" if is_revisit else header_id,
            "revisit" if is_revisit else "response",
            html or "",
        )

    assert Counter(map(summarise_record, records)) == Counter(
        make_expected_summary(n, html) for n, _, html in rows
    )
    assert {"about:blank", "http://site/a%20b%0D%0AWARC-Type:%20x"} < set(
        index_by_key(index_df.select("url").distinct(), "url")
    )
