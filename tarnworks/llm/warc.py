"""Web archives: writing pages, making whole-file gzip archives seekable, and reading by offset.

A single-stream gzip archive isn't splittable: one task must read it from the start.
`normalise_archives` decompresses it once, rewrites each record as a separate gzip member, and
writes a sidecar index. Tasks can then read the archive in parallel or fetch individual records.

Tasks write directly to a folder shared by all executors, on any file system that pyarrow supports.
Each task attempt uses unique file names, and nothing is renamed or deleted. The returned *manifest*
lists the files of successful attempts, so a lost executor leaves only unreferenced orphan files.

Empty input produces no archives, and extra columns are ignored.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnworks.functions.numbers import GIB, MIB, total
from tarnworks.llm.arrays import slice_by_weight
from tarnworks.llm.tasks import materialize_for_join, text_slices, sanitize_text
from tarnworks.llm.warc_format import build_page_record, parse_records
from tarnworks.operators.arrow import Batches, map_batches
from tarnworks.operators.joins import lookup_join
from tarnworks.session import materialize, materialize_with_metrics, make_unique_name
from tarnworks.sources.folders import Folder
from tarnworks.sources.storage import create_file, open_file

REVISIT_BYTES = 1000
ARCHIVE_BYTES = GIB
SPLIT_BYTES = 32 * MIB
# WARC header fields stored in each sidecar index entry, alongside the record's location.
INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
INDEX_SCHEMA = "offset long, length long, size long, record_type string, record_id string, url string"


def write_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write a record for each row (page_id, url, html) into whole-file gzip archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest page id
    becomes a response record and its duplicates become revisit records. Rows that share that id,
    or whose duplicate group has only null ids, are also written as responses.

    A null html is written as an empty payload, and a null url as about:blank. An archive is rolled
    over once it reaches ``archive_bytes`` uncompressed. Returns the manifest (archive, records).
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    originals = materialize_for_join(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    records = lookup_join(payloads, originals, ["sha1"]).selectExpr(
        *payloads.columns, "nullif(original, page_id) AS original"
    )
    fetched_at_utc = (fetched_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_archives,
        folder=Folder(pages.sparkSession, folder).full_path(),
        date=f"{fetched_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
        level=level,
    )
    return materialize(
        map_batches(records, write_partition, "archive string, records long")
    )


def normalise_archives(manifest: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each ``archive`` with one gzip member per record, regardless of its current layout.

    Returns source, archive, index, records and error. An index has one JSON line per record, with
    its member's offset and length. If a source is corrupt or missing, the complete records read
    before the failure are kept and ``error`` holds the message. Null and duplicate paths are
    ignored.
    """
    sources, (num_sources,) = materialize_with_metrics(
        manifest.select("archive").dropna().distinct(), F.count("*")
    )
    output_path = Folder(manifest.sparkSession, folder).full_path()

    def normalise_partition(batches: Batches) -> Iterator[list]:
        for source in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            yield [
                [value]
                for value in (source, *_normalise_archive(source, output_path, level))
            ]

    schema = "source string, archive string, index string, records long, error string"
    partitioned_sources = sources.repartitionByRange(max(num_sources, 1), "archive")
    return materialize(map_batches(partitioned_sources, normalise_partition, schema))


def read_index(manifest: DataFrame) -> DataFrame:
    """Read the sidecar indexes: archive, offset, length, uncompressed size and indexed fields."""
    lines = map_batches(manifest, _read_index_lines, "archive string, line string")
    return lines.withColumn("entry", F.from_json("line", INDEX_SCHEMA)).select(
        "archive", "entry.*"
    )


def read_records(entries: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch the records for the given index entries as archive, offset, fields and payload.

    ``fields`` maps lower-case header names to their values. Each task reads about ``split_bytes``
    of adjacent gzip members, so a large archive is split across many tasks.
    """
    locations, (stored_bytes,) = materialize_with_metrics(
        entries.select("archive", "offset", "length", "size"), total("length")
    )
    num_tasks = max(
        stored_bytes // split_bytes,
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_locations = locations.repartitionByRange(
        num_tasks, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    schema = "archive string, offset long, fields map<string, string>, payload binary"
    return map_batches(sorted_locations, _fetch_records, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``: a struct of the ``columns`` of the record that a revisit refers to.

    It is null for other records, and for revisits whose target is missing from ``records``.
    """
    originals = records.select(
        F.col("fields")["warc-record-id"].alias("reference"),
        F.struct(*columns).alias("original"),
    )
    originals = originals.dropna(subset="reference").dropDuplicates(["reference"])
    keyed_rows = records.drop("original").select(
        F.struct("*").alias("row"), F.col("fields")["warc-refers-to"].alias("reference")
    )
    revisits = lookup_join(
        keyed_rows.filter("reference IS NOT NULL"), originals, ["reference"]
    )
    non_revisits = keyed_rows.filter("reference IS NULL")
    return revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "row.*", "original"
    )


def _write_archives(
    batches: Batches, folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[tuple]:
    chunks = (
        batch[rows] for batch in batches for rows in text_slices(batch["payload"])
    )
    records = (
        build_page_record(**page, date=date)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for first_record in records:
        archive = f"{folder}/{make_unique_name()}.warc.gz"
        count = 0
        with create_file(archive) as file, gzip.GzipFile(
            "", "wb", level, file, mtime=0
        ) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                count += 1
                if stream.tell() >= archive_bytes:
                    break
        yield [archive], [count]


def _normalise_archive(
    source: str, folder: str, level: int
) -> tuple[str, str, int, str | None]:
    archive = f"{folder}/{make_unique_name()}.warc.gz"
    index_path = f"{archive}.index.jsonl"
    count = 0
    offset = 0
    with create_file(archive) as archive_file, create_file(index_path) as index_file:
        try:
            with open_file(source) as file, gzip.GzipFile(
                mode="rb", fileobj=file
            ) as stream:
                for record in parse_records(stream):
                    content = record.to_bytes()
                    length = archive_file.write(gzip.compress(content, level, mtime=0))
                    entry = {"offset": offset, "length": length, "size": len(content)}
                    entry |= {
                        key: record.fields.get(name)
                        for key, name in INDEXED_FIELDS.items()
                    }
                    index_file.write(f"{json.dumps(entry)}\n".encode())
                    count, offset = count + 1, offset + length
        except (
            FileNotFoundError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
            ValueError,
        ) as error:
            return archive, index_path, count, str(error)
    return archive, index_path, count, None


def _read_index_lines(batches: Batches) -> Iterator[tuple]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.TextIOWrapper(open_file(row["index"]), "utf-8") as file:
            while lines := file.readlines(4 * MIB):
                yield [row["archive"]] * len(lines), lines


def _fetch_records(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for rows in slice_by_weight(batch["size"].to_numpy(), 8 * MIB):
            records = []
            for archive, entries in groupby(
                batch[rows].to_pylist(), lambda row: row["archive"]
            ):
                with open_file(archive) as file:
                    for entry in entries:
                        member = file.read_at(entry["length"], entry["offset"])
                        records.append(
                            next(parse_records(io.BytesIO(gzip.decompress(member))))
                        )
            fields = [r.fields for r in records]
            payloads = [r.payload() for r in records]
            yield batch["archive"][rows], batch["offset"][rows], fields, payloads
