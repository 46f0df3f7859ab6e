import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import queries
from shelfpulse.llm.characters import MAX_CHUNK_LENGTH, find_true_runs
from shelfpulse.llm.repeats import remove_duplicate_substrings
from shelfpulse.llm.suffixes import build_suffix_buckets
from tests.llm.corpus import read_input_rows, random_text, table, replace_random_word
from tests.support import rows


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes, computed by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    result = []
    for data, hashes in zip(encoded, hashes_by_text):
        duplicate_mask = np.zeros(len(data), bool)
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + length] = True
        result.append(
            (
                list(zip(*find_true_runs(duplicate_mask))),
                np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return result


def assert_matches_reference(spark, texts: list[str | None], length: int, **options):
    result = rows(
        remove_duplicate_substrings(
            table(spark, list(enumerate(texts))), length, **options
        ),
        "doc_id",
        "removed",
        "kept",
    )
    assert [
        (list(map(tuple, spans)), kept_bytes) for _, spans, kept_bytes in result
    ] == reference_remove_repeats(texts, length)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=120), st.integers(1, 70))
def test_bucket_pointers_order_suffixes_by_prefix(symbols, depth):
    _, pointers = build_suffix_buckets(np.array(symbols, np.uint8), depth)
    prefixes = [
        bytes(symbols[start : start + depth]).ljust(depth, b"\0")
        for start in range(len(symbols))
    ]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert list(np.unique(pointers, return_inverse=True)[1]) == [
        ranks[prefix] for prefix in prefixes
    ]


def test_edge_cases_match_reference_at_full_window_length(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, self_repeated, split_text, long_text = (
        random_text(rng, 60_000)[:size]
        for size in (400, 399, 450, 600, MAX_CHUNK_LENGTH + 900)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        f"{self_repeated}#{self_repeated}",
        split_text,
        split_text[:300],
        split_text[300:],
    ]
    texts += [
        long_text,
        long_text[MAX_CHUNK_LENGTH - 200 : MAX_CHUNK_LENGTH + 300],
        "a" * 400,
        "b" * 401,
        "cd" * 200_000,
        "\0" * 400,
    ]
    texts += [
        "é" + at_threshold[::-1],
        "ĩ" + at_threshold[::-1],
        None,
        "",
        "tiny",
        "tiny",
    ]
    assert_matches_reference(spark, texts, 400)


@pytest.mark.parametrize(("length", "bucket_bytes"), [(40, 1 << 20), (40, 200), (1, 1)])
def test_near_duplicates_match_reference_regardless_of_hot_bucket_threshold(
    spark, length, bucket_bytes
):
    rng = random.Random(2)
    texts = [random_text(rng, 40, "de")]
    passage = random_text(rng, 8)
    for _ in range(150):
        text_with_passage = f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}"
        texts.append(
            rng.choice([replace_random_word(rng, rng.choice(texts)), text_with_passage])
        )
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(10)]
    assert_matches_reference(spark, [*texts, "Q"], length, bucket_bytes=bucket_bytes)


def test_treats_identical_rows_as_duplicates_and_preserves_other_columns(spark):
    documents = table(spark, [(None, "abcdef"), (None, "abcdef"), (None, "uvwxyz")])
    cleaned = remove_duplicate_substrings(documents, length=5)
    assert cleaned.columns == [*documents.columns, "removed", "kept"]
    assert rows(cleaned, "kept", "owner") == [
        (b"", "owner"),
        (b"", "owner"),
        (b"uvwxyz", "owner"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(table(spark, [])).isEmpty()


def test_suffix_array_dedup_query_matches_reference(spark, data_dir):
    doc_ids, texts = zip(
        *sorted(read_input_rows(data_dir, "documents", "doc_id", "text"))
    )
    sizes = [len((text or "").encode()) for text in texts]
    expected = []
    for doc_id, size, (spans, kept_bytes) in zip(
        doc_ids, sizes, reference_remove_repeats(texts, 400)
    ):
        digest, text = hashlib.sha256(kept_bytes).hexdigest(), kept_bytes.decode(
            errors="replace"
        )
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                digest,
                bool(spans),
                text,
            )
        )
    assert rows(queries.suffix_array_dedup(spark, data_dir)) == expected
