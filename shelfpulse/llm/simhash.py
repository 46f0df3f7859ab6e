"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the search, so any
number of exact copies costs a single point. An exact vantage-point tree search then links the distinct fingerprints.
"""

from __future__ import annotations

import re
from itertools import chain, islice, repeat, tee

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, struct, to_json

from shelfpulse.llm.frames import (
    DOCUMENT_KEY,
    make_batched_udf,
    document_key,
    materialize_for_join,
    materialize,
    attach_findings,
)
from shelfpulse.llm.vantage import build_hamming_edges
from shelfpulse.operators.identity import connected_components
from shelfpulse.operators.joins import lookup_join

HASH_SEED = 42
SHINGLE_BATCH_SIZE = (1 << 16) - 1

# Match chunks of about 1 MB that end on a word boundary, to avoid holding all words of a long text in one list.
CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `version` (a hash of the text), `fingerprint`, `group` and `component_id` for every row.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. `group` is the lowest
    fingerprint in the component and `component_id` is its lowest non-null id. Null, empty and blank texts have
    fingerprint 0 and are grouped like any other text. Duplicate rows are preserved.
    Empty input returns an empty result.
    """
    simhash_udf = make_batched_udf(
        lambda data: compute_simhash(data or b"", shingle_words), "long"
    )
    fingerprints = documents.select(
        *document_key(), simhash_udf(col("text").cast("binary")).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    components = connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("lower", "fingerprint")
    )
    groups = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = lookup_join(members, groups, ["group"]).select(
        "fingerprint", "group", "component_id"
    )
    return lookup_join(fingerprints, labels, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the lowest id, unchanged, from each group found by `find_near_duplicate_groups`.

    A null id is kept only if its group has no non-null id. Rows with the same id and text are deduplicated to one.
    """
    grouped = materialize(
        find_near_duplicate_groups(documents, shingle_words, max_distance),
        "near-duplicate-groups",
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    representatives = (
        grouped.groupBy("group")
        .agg(F.min(sort_key).alias("keeper"), count("*").alias("size"))
        .where("size > 1")
    )
    duplicates_by_key = lookup_join(grouped, representatives, ["group"]).groupBy(
        *DOCUMENT_KEY, (sort_key == col("keeper")).alias("stays")
    )
    keep_flags = materialize_for_join(
        duplicates_by_key.count().where("NOT stays OR count > 1").drop("count"),
        "near-duplicates",
    )

    flagged = attach_findings(documents, keep_flags)
    deduplicated = flagged.where("stays IS NULL").select("document")
    if not keep_flags.where("stays").isEmpty():
        first_document = min_by("document", to_json("document")).alias("document")
        deduplicated = deduplicated.union(
            flagged.where("stays")
            .groupBy(DOCUMENT_KEY)
            .agg(first_document)
            .select("document")
        )
    return deduplicated.select("document.*")


def compute_simhash(data: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in CHUNK_PATTERN.finditer(data)
    )
    first_words = list(islice(words, shingle_words))
    word_iterators = tee(chain(first_words, words), len(first_words))
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(iterator, offset, None)
                for offset, iterator in enumerate(word_iterators)
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
