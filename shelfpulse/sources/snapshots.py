"""Read and write catalog snapshots as JSON files.

A snapshot's documents are written first and a small commit marker last. Readers discover snapshots through the
markers, so they never see a partial write. Rewriting a snapshot publishes a higher revision that supersedes it.

    <root>/complete/<run time>-<revision>.json
    <root>/documents/<write id>/snapshot=<run time in microseconds>/part-*
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    lit,
    pmod,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    xxhash64,
)

from shelfpulse.functions.clock import instant, is_in_timestamps, to_micros
from shelfpulse.schemas import CATALOG_SNAPSHOTS
from shelfpulse.sources.exports import JSON_OPTIONS
from shelfpulse.sources.files import HadoopFolder
from shelfpulse.sources.json_arrays import read_json_arrays
from shelfpulse.sources.tables import create_local_relation

Layout = Literal["lines", "array"]
LAYOUTS = ("lines", "array")

# `page` is the feed page that a collected product came from. It is null in snapshots from other sources.
DOCUMENT_DDL = f"{CATALOG_SNAPSHOTS.ddl}, page bigint"
MARKER_DDL = "run_ts string, revision int, layout string, path string"

DOCUMENTS_PER_ARRAY = 1000


@dataclass(frozen=True)
class Snapshot:
    """The commit marker of a complete snapshot. `path` is None if the snapshot has no documents."""

    run_ts: datetime
    revision: int
    layout: Layout
    path: str | None

    @classmethod
    def from_marker(cls, marker: dict) -> Snapshot:
        return cls(**{**marker, "run_ts": datetime.fromisoformat(marker["run_ts"])})


def get_markers_path(root: str) -> str:
    return f"{root}/complete"


def get_latest_revisions(snapshots: Iterable[Snapshot]) -> list[Snapshot]:
    """Return the latest revision of each snapshot, ordered by run time."""
    sorted_snapshots = sorted(
        snapshots, key=lambda snapshot: (snapshot.run_ts, snapshot.revision)
    )
    return list({snapshot.run_ts: snapshot for snapshot in sorted_snapshots}.values())


def list_snapshots(
    spark: SparkSession, root: str, after: datetime | None = None
) -> list[Snapshot]:
    """List the committed snapshots under `root`, oldest first. If `after` is given, only later markers are read."""
    markers_dir = HadoopFolder(spark, get_markers_path(root))
    names = [
        name
        for name in markers_dir.names()
        if after is None or name.partition("-")[0] > _format_run_ts(after)
    ]
    return get_latest_revisions(
        Snapshot.from_marker(markers_dir.read_json(name)) for name in names
    )


def write_snapshots(
    documents: DataFrame,
    run_times: Sequence[datetime],
    root: str,
    layout: Layout = "lines",
) -> list[Snapshot]:
    """Publish one snapshot for each of `run_times`, including empty ones, in a single pass over `documents`.

    The 'lines' layout is JSON Lines, which is splittable. The 'array' layout deduplicates documents and writes one
    pretty-printed array per file, for human readers and for programs that load a whole file at once.
    """
    drafts = stage_snapshots(documents, run_times, root, layout)
    publish_snapshots(documents.sparkSession, root, drafts)
    return drafts


def stage_snapshots(
    documents: DataFrame,
    run_times: Sequence[datetime],
    root: str,
    layout: Layout = "lines",
) -> list[Snapshot]:
    """Write the snapshots' data files, which stay invisible to readers until `publish_snapshots` commits them."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    output_dir = HadoopFolder(
        documents.sparkSession, f"{root}/documents/{uuid.uuid4().hex}"
    )
    fields = CATALOG_SNAPSHOTS.columns + [
        name for name in documents.columns if name == "page"
    ]
    snapshot_df = documents.where(is_in_timestamps("run_ts", run_times)).select(
        *fields, unix_micros("run_ts").alias("snapshot")
    )
    if layout == "lines":
        snapshot_df.write.options(**JSON_OPTIONS).partitionBy("snapshot").json(
            output_dir.address()
        )
    else:
        arrays = _serialize_indented_arrays(snapshot_df, fields)
        arrays.write.option("maxRecordsPerFile", 1).partitionBy("snapshot").text(
            output_dir.address()
        )

    paths = {name: f"{output_dir.address()}/{name}" for name in output_dir.names()}
    revisions = Counter(
        name.partition("-")[0]
        for name in HadoopFolder(documents.sparkSession, get_markers_path(root)).names()
    )
    return [
        Snapshot(
            run_ts,
            revisions[_format_run_ts(run_ts)] + 1,
            layout,
            paths.get(f"snapshot={to_micros(run_ts)}"),
        )
        for run_ts in sorted(run_times)
    ]


def publish_snapshots(
    spark: SparkSession, root: str, drafts: Sequence[Snapshot]
) -> None:
    markers_dir = HadoopFolder(spark, get_markers_path(root))
    for draft in drafts:
        marker = {**asdict(draft), "run_ts": draft.run_ts.isoformat()}
        markers_dir.publish_json(
            f"{_format_run_ts(draft.run_ts)}-{draft.revision:04d}.json", marker
        )


def _format_run_ts(run_ts: datetime) -> str:
    return f"{run_ts.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"


def _serialize_indented_arrays(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one JSON array string per file, hash-partitioning documents into groups of about `DOCUMENTS_PER_ARRAY`.

    Duplicate documents hash to the same file. They are deduplicated before the shuffle, so they cannot cause skew.
    """
    file_counts = df.groupBy("snapshot").agg(
        ceil(count("*") / DOCUMENTS_PER_ARRAY).alias("files")
    )
    file_count_map = create_map(
        *(lit(value) for row in file_counts.collect() for value in row)
    )
    document_json = to_json(struct(*fields), {**JSON_OPTIONS, "pretty": "true"})
    indented_json = replace(document_json, lit("\n"), lit("\n  "))
    return (
        df.groupBy(
            "snapshot",
            pmod(
                xxhash64("product_id"),
                file_count_map.cast("map<bigint,bigint>")[col("snapshot")],
            ),
        )
        .agg(
            array_join(sort_array(collect_set(indented_json)), ",\n  ").alias(
                "elements"
            )
        )
        .select("snapshot", concat(lit("[\n  "), "elements", lit("\n]")).alias("value"))
    )


def read_snapshots(spark: SparkSession, snapshots: Iterable[Snapshot]) -> DataFrame:
    """Read the documents of the given snapshots. A corrupt file fails the read instead of silently dropping rows."""
    paths: dict[Layout, list[str]] = {}
    for snapshot in snapshots:
        if snapshot.path:
            paths.setdefault(snapshot.layout, []).append(snapshot.path)
    dfs = [
        _read_json(spark, layout_paths, DOCUMENT_DDL, layout)
        for layout, layout_paths in paths.items()
    ]
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else create_local_relation(spark, [], DOCUMENT_DDL)
    )


def read_catalog_file(
    spark: SparkSession, path: str, run_ts: datetime, layout: Layout = "array"
) -> DataFrame:
    """Read a catalog file written by an external collector as the snapshot for `run_ts`.

    These files have no run timestamp, may contain nested values where this library stores JSON strings, and may use
    the feed's `referenceId` in place of `reference_id`. A single large array, indented or not, is read in parallel.
    """

    def normalize_reference_id(item: Column) -> Column:
        return item.withField(
            "reference_id", coalesce(item.reference_id, item.referenceId)
        ).dropFields("referenceId")

    ddl = CATALOG_SNAPSHOTS.ddl.replace(
        "reference_id string", "reference_id string, referenceId string"
    )
    documents = _read_json(spark, [path], ddl, layout)
    return documents.withColumns(
        {"run_ts": instant(run_ts), "items": transform("items", normalize_reference_id)}
    )


def _read_json(
    spark: SparkSession, paths: list[str], ddl: str, layout: Layout
) -> DataFrame:
    if layout == "array":
        return read_json_arrays(spark, paths, ddl)
    return spark.read.schema(ddl).json(paths, mode="FAILFAST")
