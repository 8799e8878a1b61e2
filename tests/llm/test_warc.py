"""Tests for WARC round trips, revisit records, random access, file format and corruption."""

import hashlib
import io
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext

from metricmill.llm.queries import archived_pages
from metricmill.llm.sql import ARCHIVED_PAGES
from metricmill.llm.warc.archive import (
    BundleLayout,
    to_arrow_uri,
    read_archive,
    read_index,
    write_archive,
)
from metricmill.llm.warc.seekable import SeekableReader, SeekableWriter
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_pages,
    prose,
    with_conflicting_columns,
)

SMALL_FILES = BundleLayout(frame_bytes=4000, bundle_bytes=8000)

# The last payload deliberately mimics the start of another WARC record.
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "<p>é</p>" * 300_000,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rng = random.Random(1)
    bodies = [*PAYLOADS, *(prose(rng, 150) for _ in range(150))]
    archive_dir = str(tmp_path_factory.mktemp("warc") / "première archive")
    rows = [(n, f"https://example.org/{n}", body) for n, body in enumerate(bodies)]
    write_archive(
        with_conflicting_columns(make_pages(spark, rows), "payload"),
        archive_dir,
        layout=SMALL_FILES,
    )
    return archive_dir, bodies


def test_round_trip_preserves_payloads(spark, archive):
    archive_dir, bodies = archive
    for row, body in zip(
        sorted(read_archive(spark, archive_dir).collect()), bodies, strict=True
    ):
        payload = (body or "").encode()
        assert (row.url, row.payload) == (f"https://example.org/{row.page_id}", payload)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()


def test_records_are_fetched_by_id(spark, archive):
    archive_dir, bodies = archive
    index_df = read_index(spark, archive_dir).filter("page_id IN (3, 77)")
    actual = read_archive(spark, archive_dir, index_df).collect()
    assert {row.page_id: row.payload.decode() for row in actual} == {
        3: bodies[3],
        77: bodies[77],
    }


def test_bundles_are_valid_zstandard_and_index_offsets_locate_records(spark, archive):
    archive_dir, _ = archive
    index = read_index(spark, archive_dir).collect()
    files = {
        path.name: path.read_bytes() for path in Path(archive_dir, "bundles").iterdir()
    }
    assert files.keys() == {entry.bundle for entry in index} and len(files) > 3
    assert (
        max(entry.frame for entry in index) > 0 < max(entry.offset for entry in index)
    )

    for name, data in files.items():
        entries = [entry for entry in index if entry.bundle == name]
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert len(stream.readall()) == sum(entry.length for entry in entries)
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == 0x8F92EAB1
        sizes = [
            row[0] for row in struct.iter_unpack("<III", data[-9 - 12 * n_frames : -9])
        ]
        for entry in entries:
            frame = zstandard.decompress(
                data[sum(sizes[: entry.frame]) :][: sizes[entry.frame]]
            )
            record = frame[entry.offset : entry.offset + entry.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: {entry.record_id}\r\n".encode() in record


def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, output, as_if_large
):
    large_body, small_body = "é" * 50, "x" * 99
    rows = [(n, None, large_body) for n in (None, 5, 5, *range(6, 200))]
    rows += [(1, "", small_body), (2, "http://example.org/é\r\nA: b", small_body)]
    write_archive(make_pages(spark, rows), output)
    actual = read_archive(spark, output).collect()

    assert Counter(
        (row.record_type, row.refers_to, row.payload_bytes) for row in actual
    ) == {
        ("response", None, 100): 2,
        ("revisit", 5, 100): 195,
        ("response", None, 99): 2,
    }
    original_record_id = next(row.record_id for row in actual if row.page_id == 5)
    assert {row.refers_to_record for row in actual if row.payload is None} == {
        original_record_id
    }
    assert {row.url for row in actual} == {
        None,
        "http://example.org/%C3%A9%0D%0AA:%20b",
    }


def test_revisits_on_mounted_filesystem_match_brute_force(spark, output, mounted):
    rng = random.Random(4)
    bodies = [None, "", "x" * 99, "x" * 100, *(prose(rng, 30) for _ in range(20))]
    payloads = {n: rng.choice(bodies) for n in rng.sample(range(1000), 90)}
    write_archive(
        make_pages(spark, [(n, None, body) for n, body in payloads.items()]),
        mounted(output),
    )
    expected = []
    for n, body in payloads.items():
        first_id = min(other_id for other_id in payloads if payloads[other_id] == body)
        is_revisit = first_id < n and len((body or "").encode()) >= 100
        expected.append(
            (n, "revisit", first_id) if is_revisit else (n, "response", None)
        )
    result_df = read_archive(spark, mounted(output)).select(
        "page_id", "record_type", "refers_to"
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_converts_hadoop_uri_schemes_to_pyarrow():
    # The bucket names are placeholders; no network requests are made.
    assert to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
    assert to_arrow_uri("hdfs://node:8020/a") == "hdfs://node:8020/a"
    with pytest.raises(ValueError, match="not on ftp"):
        to_arrow_uri("ftp://host/a")


def test_task_retry_archives_each_record_exactly_once(spark, output, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    bundles_dir = Path(output, "bundles")

    def fail_first_attempt_mid_write(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0 and bundles_dir.exists():
                raise OSError("a failure made up for the test")

    rng = random.Random(2)
    source_df = make_pages(spark, [(n, None, prose(rng, 600)) for n in range(1500)])
    flaky_df = source_df.mapInArrow(fail_first_attempt_mid_write, source_df.schema)
    write_archive(flaky_df, output, layout=SMALL_FILES)
    assert sorted(row.page_id for row in read_archive(spark, output).collect()) == [
        *range(1500)
    ]


@pytest.mark.parametrize("place", [12, -1])
def test_reader_detects_corruption(place):
    sink = io.BytesIO()
    writer = SeekableWriter(sink, 3)
    writer.add_frame(random.Random(3).randbytes(100))
    writer.finish()
    # Flip one bit to simulate corruption.
    sink.getbuffer()[place] ^= 1
    with pytest.raises(OSError):
        SeekableReader(sink).frame(0)


def test_archived_pages_query_matches_sql(spark, sample_dir):
    assert_matches_sql(archived_pages(spark, sample_dir), ARCHIVED_PAGES, sample_dir)
