"""Parallel reader for files that contain a single JSON array of documents, even when the input is one large file.

Spark reads such a file in a single task because it cannot find document boundaries. Two delimiters can identify them,
since neither can occur inside a JSON string: a newline followed by the first-level indent and a brace, or a brace
followed by the documents' first key. With the delimiter as its line separator, the text reader splits the file by byte
range, and each chunk is parsed independently.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
)

from shelfpulse.sources.files import HadoopFolder

SPLIT_THRESHOLD_BYTES = 16 << 20
LAYOUT_SAMPLE_BYTES = 1 << 20

_INDENT_PATTERN = re.compile(rb"(\[[ \r]*)(\n[ \t]+\{)")
_FIRST_KEY_PATTERN = re.compile(rb'(\s*\[\s*)(\{\s*"\w+"\s*:)')


class _SplitLayout(NamedTuple):
    """A file's array prefix (`bracket`), document delimiter (`mark`) and whether it can also match nested objects."""

    bracket: str
    mark: str
    may_nest: bool


def read_json_arrays(
    spark: SparkSession,
    paths: Sequence[str],
    ddl: str,
    split_threshold: int = SPLIT_THRESHOLD_BYTES,
) -> DataFrame:
    """Read the documents in the JSON array files at or under `paths`. Corrupt or truncated files fail the read.

    Files larger than `split_threshold` bytes are split. Unindented files first go through a parallel validation pass
    to check that no split falls inside a document. If one does, because a nested object starts with the same key, the
    file is read in a single task, as are compressed files.
    """
    large_files = (
        spark.read.format("binaryFile")
        .load(list(paths))
        .where(col("length") > split_threshold)
    )
    uris_by_layout = defaultdict(list)
    for uri, path, size in large_files.select(
        _file_path_column(), "path", "length"
    ).collect():
        if layout := _detect_layout(spark, path, size):
            uris_by_layout[layout].append(uri)

    split_dfs, split_uris = [], []
    for layout, uris in uris_by_layout.items():
        if layout.may_nest:
            invalid_chunks = _read_chunks(spark, paths, layout, uris).where(
                isnull(json_array_length("piece"))
            )
            uris = sorted(
                set(uris)
                - {
                    row.file
                    for row in invalid_chunks.select("file").distinct().collect()
                }
            )
        parsed = from_json("piece", f"array<struct<{ddl}>>", {"mode": "FAILFAST"})
        documents = _read_chunks(spark, paths, layout, uris).select(
            explode_outer(parsed).alias("document")
        )
        split_dfs.append(documents.where(isnotnull("document")).select("document.*"))
        split_uris += uris
    unsplit_df = (
        spark.read.schema(ddl)
        .json(list(paths), multiLine=True, mode="FAILFAST")
        .where(~_file_path_column().isin(split_uris))
    )
    return reduce(DataFrame.unionByName, split_dfs, unsplit_df)


def _file_path_column() -> Column:
    return col("_metadata.file_path")


def _read_chunks(
    spark: SparkSession, paths: Sequence[str], layout: _SplitLayout, uris: Sequence[str]
) -> DataFrame:
    """Split each `file` on the delimiter and wrap each chunk as a standalone JSON array in the `piece` column."""
    chunks = spark.read.text(list(paths), lineSep=layout.mark).where(
        _file_path_column().isin(list(uris))
    )
    # A chunk ends with either a comma or the array's closing bracket, after which the parser ignores trailing text.
    chunk_json = concat(lit(f"[{layout.mark}"), "value", lit("null]"))
    return chunks.where(col("value") != layout.bracket).select(
        _file_path_column().alias("file"), chunk_json.alias("piece")
    )


def _detect_layout(spark: SparkSession, path: str, size: int) -> _SplitLayout | None:
    """Detect how to split a file by sampling its head and tail. Return None if no delimiter is found."""
    parent, _, name = path.rpartition("/")
    folder = HadoopFolder(spark, parent)
    head, tail = (
        folder.read_bytes(name, offset, LAYOUT_SAMPLE_BYTES)
        for offset in (0, max(size - LAYOUT_SAMPLE_BYTES, 0))
    )
    head_match = _INDENT_PATTERN.match(head) or _FIRST_KEY_PATTERN.match(head)
    if not head_match or (
        head_match.re is _FIRST_KEY_PATTERN and head_match[2] not in tail
    ):
        return None
    # Truncation right after a document would otherwise go undetected, because every chunk would still parse.
    if not tail.rstrip().endswith(b"]"):
        raise ValueError(f"{path} ends before its array does")
    return _SplitLayout(
        head_match[1].decode(),
        head_match[2].decode(),
        may_nest=head_match.re is _FIRST_KEY_PATTERN,
    )
