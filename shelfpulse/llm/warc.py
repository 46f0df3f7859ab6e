"""Write web pages to a sharded WARC archive, and read archives back.

Output is deterministic: the same pages produce byte-identical files regardless of partitioning or task retries.
Each task writes a file under a temporary name and renames it once complete. The archive is committed when its commit
file points to the manifest, and readers open only the files listed in the manifest. Tasks access the folder through
Arrow's file systems, so it may be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from shelfpulse.llm.frames import (
    ddl_to_arrow_schema,
    make_batched_udf,
    materialize_for_join,
    materialize,
    uniform,
)
from shelfpulse.llm.warc_records import (
    CorruptArchive,
    Page,
    build_compressed_record,
    read_records,
)
from shelfpulse.operators.joins import lookup_join, repartition_without_coalescing
from shelfpulse.sources.files import HadoopFolder

COMMIT_FILE = "archive.json"
MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORDS_SCHEMA = (
    "path string, record_type string, record_id string, url string, date string, page_id long, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

HEADER_BYTES = 500
SAMPLES_PER_SHARD = 32
MAX_SAMPLED_IDS = 2_000_000
BUFFER_BYTES = 8 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 << 20,
    shard_bytes: int = 2 << 30,
    min_shards: int = 32,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, ordered by id, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response
    record and the others as revisit records. A shard is an id range of about `shard_bytes` before compression; smaller
    inputs are still split into about `min_shards`. Files roll over before exceeding `file_bytes`, unless a single
    record is larger than that.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. Null ids sort first. Rows tied
    for the largest id are all responses, and rows identical in all three columns are written once. Empty input
    produces an archive with no files. A failed write can be retried; a committed folder raises FileExistsError.
    """
    spark = pages.sparkSession
    target = HadoopFolder(spark, folder)
    if target.has(COMMIT_FILE):
        raise FileExistsError(f"{folder} already holds an archive")
    folder_uri = target.address()
    schema = ddl_to_arrow_schema(MANIFEST_SCHEMA)

    payload = coalesce("html", lit("")).cast("binary")
    content_hash = unhex(sha2(payload, 256)).alias("content")
    pages = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload"), content_hash
    )
    page_metadata = materialize(
        pages.withColumn("size", length("payload")).drop("payload"), "page-inventory"
    )
    originals = materialize_for_join(
        _find_original_pages(page_metadata.where(col("size") >= min_revisit_bytes)),
        "original-pages",
    )
    bounds = _compute_shard_bounds(
        lookup_join(page_metadata, originals, ["content"], "left"),
        shard_bytes,
        min_shards,
    )

    def encode_page(
        page_id: int | None, url: str | None, payload: bytes, original: dict | None
    ) -> tuple[int, bytes]:
        shard = 0 if page_id is None else bisect_right(bounds, page_id)
        return shard, build_compressed_record(
            Page(page_id, url), payload, date, original and Page(**original)
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, shard_rows in groupby(
            (row for row, _ in groupby(rows)), key=itemgetter(0)
        ):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(folder_uri, shard, shard_rows, file_bytes)), schema
            )

    encoded = make_batched_udf(encode_page, "shard int, member binary")(
        "page_id", "url", "payload", _revisit_target()
    )
    records = lookup_join(pages, originals, ["content"], "left").select(
        "page_id", encoded.alias("encoded")
    )
    sorted_records = (
        records.select("encoded.shard", "page_id", "encoded.member")
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("page_id", "member")
    )
    manifest_name = f"manifest-{uuid.uuid4().hex}"
    sorted_records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(
        f"{folder_uri}/{manifest_name}"
    )
    target.publish_json(COMMIT_FILE, {"manifest": manifest_name})
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file, with its full `path`. Raises FileNotFoundError if the archive is uncommitted."""
    archive = HadoopFolder(spark, folder)
    if not archive.has(COMMIT_FILE):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(
        f"{archive.address()}/{archive.read_json(COMMIT_FILE)['manifest']}"
    )
    return manifest.withColumn("path", concat(lit(f"{archive.address()}/"), "file"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records of a committed archive, in the format returned by `read_warc_files`."""
    return read_warc_files(read_manifest(spark, folder))


def read_warc_files(files: DataFrame) -> DataFrame:
    """Stream the gzipped WARC file at each `path` into rows matching `RECORDS_SCHEMA`.

    The job fails on a length or digest mismatch and, if `files` has a `records` column, on a record count mismatch.
    """
    schema = ddl_to_arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in _read_warc_file(file["path"], file.get("records")):
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes
                    + HEADER_BYTES
                    + len(row["payload"] or b"")
                ) >= BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    file_list = files.select(
        *(name for name in ("path", "records") if name in files.columns)
    )
    return repartition_without_coalescing(file_list, ["path"]).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def _find_original_pages(page_metadata: DataFrame) -> DataFrame:
    """For each duplicated payload, return the page whose response record stores it."""
    original = F.max(struct("page_id", "url")).alias("original")
    return (
        page_metadata.groupBy("content")
        .agg(original, F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )


def _revisit_target() -> Column:
    return when(~col("original.page_id").eqNullSafe(col("page_id")), col("original"))


def _compute_shard_bounds(
    page_metadata: DataFrame, shard_bytes: int, min_shards: int
) -> list[int]:
    """Return the page ids at which shards start, estimated from a bounded sample weighted by page size.

    Spark's built-in range partitioning resamples for every job, so its output files would differ between runs.
    """
    weight = HEADER_BYTES + when(
        _revisit_target().isNull(), col("size").cast("long")
    ).otherwise(0)
    total_bytes = page_metadata.agg(F.sum(weight)).first()[0] or 1
    num_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
    probability = weight * (
        min(num_shards * SAMPLES_PER_SHARD, MAX_SAMPLED_IDS) / total_bytes
    )
    sample = (
        page_metadata.where(uniform("page_id") < probability)
        .select("page_id")
        .dropna()
        .distinct()
    )
    ids = sorted(sample.toArrow()["page_id"].to_pylist())
    return (
        sorted({ids[len(ids) * shard // num_shards] for shard in range(1, num_shards)})
        if ids
        else []
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop URIs use `s3a:` and are not percent-encoded."""
    uri = re.sub("^s3a:", "s3:", uri)
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


def _write_shard(
    folder_uri: str, shard: int, rows: Iterator[tuple], file_bytes: int
) -> Iterator[dict]:
    """Write (shard, page id, gzip member) rows to rolling files, and yield a manifest entry for each file.

    File names end in a content hash, so retries are idempotent: a file written by an earlier attempt is left in place.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    fs.create_dir(folder)
    _, page_id, member = next(rows)
    for file_index in count():
        temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
        entry = {"records": 0, "bytes": 0, "first_page_id": page_id}
        checksum = hashlib.sha256()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            while member and (
                not entry["records"] or entry["bytes"] + len(member) <= file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_page_id=page_id,
                )
                _, page_id, member = next(rows, (shard, None, None))
        file_name = (
            f"pages-{shard:06}-{file_index:05}-{checksum.hexdigest()[:16]}.warc.gz"
        )
        if fs.get_file_info(f"{folder}/{file_name}").type == FileType.NotFound:
            fs.move(temp_path, f"{folder}/{file_name}")
        else:
            fs.delete_file(temp_path)
        yield {**entry, "file": file_name, "sha256": checksum.hexdigest()}
        if not member:
            return


def _read_warc_file(path: str, expected_count: int | None) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    record_count = 0
    with fs.open_input_stream(fs_path, compression=None) as raw, gzip.GzipFile(
        fileobj=raw, mode="rb"
    ) as stream:
        for record_count, record in enumerate(read_records(stream), 1):
            yield {"path": path, **record._asdict()}
    if expected_count not in (None, record_count):
        raise CorruptArchive(
            f"{path} holds {record_count} records instead of {expected_count}"
        )
