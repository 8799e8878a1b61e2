"""Write pages to a WARC archive and read them back, in full or by record ID.

An archive consists of ``bundles/*.warc.zst`` and a Parquet ``index``. Executors access bundles
through PyArrow file systems after Hadoop has resolved any mount points. Task retries are safe: a
bundle is renamed to its final path only once complete, and is part of the archive only if the
committed index references it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricmill.llm.common.batches import text_slices
from metricmill.llm.common.frames import MAX_ID
from metricmill.llm.warc.records import decode_record, encode_record
from metricmill.llm.warc.seekable import SeekableReader, SeekableWriter
from metricmill.operators.joins import Lookup
from metricmill.settings import get_max_parallelism
from metricmill.storage import files

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {
    **{scheme: scheme for scheme in ("file", "hdfs", "gs", "abfs", "abfss")},
    **dict.fromkeys(("s3", "s3a", "s3n"), "s3"),
}

# Adjacent frames are read by the same task to reduce the number of seek table loads.
FRAMES_PER_READ = 8


@dataclass(frozen=True)
class BundleLayout:
    """Size, compression and deduplication settings for bundles.

    A frame is flushed once it holds ``frame_bytes`` of records, so fetching one record decompresses
    roughly that many bytes. A bundle rolls over at ``bundle_bytes`` of compressed frames. Payloads
    smaller than ``min_revisit_bytes`` are not deduplicated, as a revisit would save no space.
    """

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 100


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    layout: BundleLayout = BundleLayout(),
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads are deduplicated: the page with the smallest ``page_id`` is stored as a
    response record and the others as revisit records that reference it. The index maps each record
    ID to its bundle, frame and offset within the frame.

    A null ``html`` is stored as an empty payload, and a null or empty ``url`` reads back as null.
    Characters not allowed in a URI are percent-encoded. Null page IDs sort last, and record IDs
    break ties. Rows that are identical in all three columns each get a record with the same ID and
    type. Records are never split, regardless of size. Other columns are ignored. Empty input
    produces an empty archive.
    """
    files.make_folder(pages.sparkSession, folder)
    bundles_uri = _bundles_uri(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _build_frames(batches, warc_date, layout.frame_bytes)
        for first_frame in frames:
            entries = _write_bundle(chain([first_frame], frames), bundles_uri, layout)
            yield pa.RecordBatch.from_pylist(entries, schema)

    index = _with_revisit_references(pages, layout.min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which holds the location of each record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records in an archive, or only those whose ``record_id`` is in ``record_ids``.

    Only frames containing the requested records are read. A revisit record has a null ``payload``;
    its content is in the record referenced by ``refers_to_record``. A corrupt frame or payload
    fails the job.
    """
    bundles_uri = _bundles_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for records in _read_frames(entries, bundles_uri):
            yield pa.RecordBatch.from_pylist(records, schema)

    frame_bucket = F.floor(F.col("frame") / FRAMES_PER_READ)
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(get_max_parallelism(spark), "bundle", frame_bucket)
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified Hadoop path to the equivalent PyArrow URI."""
    scheme, _, location = hadoop_path.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"bundles can lie on {', '.join(ARROW_SCHEMES)}, but not on {scheme}"
        )
    return quote(f"{ARROW_SCHEMES[scheme]}:{location}", safe=":/@")


def _bundles_uri(spark: SparkSession, folder: str) -> str:
    return to_arrow_uri(f"{files.resolve_path(spark, folder)}/bundles")


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and IDs, plus the original response's IDs for revisit records."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "payload_digest")))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )
    records = (
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string").cast("binary"),
            payload.alias("payload"),
        )
        .withColumn("payload_digest", F.sha2("payload", 256))
        .withColumn("record_id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")))
    )
    sort_key = F.struct(F.coalesce("page_id", F.lit(MAX_ID)), "record_id", "page_id")
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(
            "payload_digest",
            F.col("first.record_id").alias("original_record_id"),
            F.col("first.page_id").alias("original_page_id"),
        )
    )
    joined = Lookup(originals, ["payload_digest"]).attach_to(records, "left")
    return joined.withColumn(
        "original_record_id", F.nullif("original_record_id", "record_id")
    )


def _build_frames(
    batches: Iterator[pa.RecordBatch], warc_date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Concatenate whole records into frames and yield each frame with its index entries."""
    buffer, entries = bytearray(), []
    for batch in batches:
        for row_slice in text_slices(batch["payload"]):
            for page in batch[row_slice].to_pylist():
                record = encode_record(page, warc_date)
                byte_range = {"offset": len(buffer), "length": len(record)}
                entries.append(
                    {"record_id": page["record_id"], "page_id": page["page_id"]}
                    | byte_range
                )
                buffer += record
                if len(buffer) >= frame_bytes:
                    yield bytes(buffer), entries
                    buffer, entries = bytearray(), []
    if entries:
        yield bytes(buffer), entries


def _write_bundle(
    frames: Iterator[tuple[bytes, list[dict]]], bundles_uri: str, layout: BundleLayout
) -> list[dict]:
    """Write frames to one bundle, up to its size threshold, and return its index entries.

    The file name is derived from the content, so a retried task overwrites its own bundle.
    """
    file_system, folder = FileSystem.from_uri(bundles_uri)
    task = TaskContext.get()
    temp_path = f"{folder}/.attempt-{task.taskAttemptId()}"
    file_system.create_dir(folder)
    entries = []
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        writer = SeekableWriter(sink, layout.level)
        for content, frame_entries in frames:
            frame_index = writer.add_frame(content)
            entries += [entry | {"frame": frame_index} for entry in frame_entries]
            if writer.size >= layout.bundle_bytes:
                break
        bundle_name = f"part-{task.partitionId():05}-{xxhash.xxh3_128_hexdigest(writer.finish())}.warc.zst"
    file_system.move(temp_path, f"{folder}/{bundle_name}")
    return [entry | {"bundle": bundle_name} for entry in entries]


def _read_frames(entries: Iterator[dict], bundles_uri: str) -> Iterator[list[dict]]:
    file_system, folder = FileSystem.from_uri(bundles_uri)
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with file_system.open_input_file(f"{folder}/{bundle_name}") as source:
            reader = SeekableReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_index)
                byte_ranges = map(itemgetter("offset", "length"), frame_entries)
                yield [
                    decode_record(content[offset : offset + size])
                    for offset, size in byte_ranges
                ]
