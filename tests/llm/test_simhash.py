import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from shelfpulse.llm import queries
from shelfpulse.llm.simhash import drop_near_duplicates, compute_simhash
from shelfpulse.llm.vantage import build_hamming_edges
from shelfpulse.sources.tables import create_local_relation
from tests.llm.corpus import (
    find_connected_components,
    read_input_rows,
    random_text,
    table,
    replace_random_word,
)
from tests.support import rows, values


def reference_fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(points: list[int], max_distance: int) -> dict:
    unsigned_points = np.array([point % 2**64 for point in points], np.uint64)
    close_pairs = zip(
        *np.nonzero(
            np.bitwise_count(unsigned_points[:, None] ^ unsigned_points) <= max_distance
        )
    )
    return find_connected_components(
        points, ((points[i], points[j]) for i, j in close_pairs)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "two\vWORDS",
        "a b c d",
        "É\u00a0é \x1c\x85 x y",
        "a b c a b c a",
    ]
    + [random_text(random.Random(1), 150_000)],
    ids=len,
)
def test_fingerprints_match_reference(text):
    assert compute_simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert spark.range(1).select(xxhash64(lit("é b c"))).first()[0] == compute_simhash(
        "é B\nc".encode(), 3
    )


@pytest.mark.parametrize(("reach", "shard_size"), [(3, 40), (1, 1000), (6, 300)])
def test_vp_tree_components_match_brute_force(spark, reach, shard_size):
    rng = random.Random(reach)
    points = [rng.getrandbits(64) for _ in range(1200)]
    for base_point in [None] * 1200 + [points[0]] * 600:
        points.append(
            (base_point or rng.choice(points))
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    points = sorted({point - (point >> 63 << 64) for point in points})
    fingerprints = create_local_relation(
        spark, [(point,) for point in points], "fingerprint long"
    )
    edges = rows(build_hamming_edges(fingerprints, reach, shard_size))
    assert find_connected_components(points, edges) == reference_components(
        points, reach
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 20_000)
    repeated_text = random_text(rng, 50)
    null_id_text = random_text(rng, 50)
    duplicates = [
        (7, long_text),
        (3, replace_random_word(rng, long_text)),
        (None, long_text.upper()),
        *((n, repeated_text) for n in range(10, 400)),
    ]
    edge_cases = [
        (10, repeated_text),
        (5, None),
        (4, ""),
        (6, " \n"),
        (None, null_id_text),
        (None, null_id_text),
        (3, random_text(rng, 50)),
    ]
    documents = table(spark, duplicates + edge_cases)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert values(deduplicated, "doc_id") == [None, 3, 3, 4, 10]


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_simhash_dedup_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_input_rows(data_dir, "documents", "doc_id", "text")
    }
    components = reference_components(sorted(set(fingerprints.values())), 3)
    min_doc_ids = {}
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.setdefault(components[value], doc_id))
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert rows(queries.simhash_dedup(spark, data_dir)) == expected
