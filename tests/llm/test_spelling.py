"""Test spelling groups against a brute-force pairwise comparison. The misspelled words are synthetic."""

import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import queries, spelling, statements
from shelfpulse.llm.fm_index import WordIndex
from shelfpulse.llm.spelling import (
    group_spelling_variants,
    count_words,
    extract_word_occurrences,
)
from tests.llm.corpus import table
from tests.support import assert_same_table, sort_nulls_first, rows, run_sql
from tests.support import settings as spark_settings

WORD_COUNTS_DDL = "word string, n long"


def are_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if other is not None and counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_nulls_first(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.sets(
        st.text("ab \x00é🛒", max_size=5) | st.text("ab", max_size=7),
        min_size=1,
        max_size=60,
    )
)
def test_index_finds_exactly_the_pairs_one_edit_apart(vocabulary):
    words = sorted(vocabulary)
    actual = {
        frozenset((words[a], words[b]))
        for block in WordIndex(words).near_pairs()
        for a, b in zip(*block)
    }
    assert actual == {
        frozenset(pair) for pair in combinations(words, 2) if are_one_edit_apart(*pair)
    }


@pytest.mark.parametrize("bucket_words", [2, 10**6])
def test_groups_match_brute_force_reference(spark, monkeypatch, bucket_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", 40)
    rng = random.Random(bucket_words)
    counts = {
        "".join(rng.choices("abé", k=rng.randint(0, 8))): 2 ** rng.randint(0, 12)
        for _ in range(1200)
    }
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        actual = rows(
            group_spelling_variants(
                table(spark, list(counts.items()), WORD_COUNTS_DDL),
                bucket_words=bucket_words,
            )
        )
    assert actual == reference_groups(counts)


def test_words_with_common_prefix_are_split_into_small_buckets(spark):
    skewed_counts = [
        ("commonstart" + "".join(suffix), 1) for suffix in product("abcdefgh", repeat=4)
    ]
    buckets_df = spelling._assign_buckets(
        table(spark, skewed_counts, WORD_COUNTS_DDL), bucket_words=100
    )
    assert (
        max(size for _, size in buckets_df.groupBy("bucket").count().collect()) <= 100
    )
    assert (
        spelling.find_similar_word_pairs(
            table(spark, skewed_counts, WORD_COUNTS_DDL), bucket_words=100
        ).count()
        == 8**4 * 4 * 7 // 2
    )


def test_handles_ties_chains_nulls_duplicates_and_long_words(spark):
    long_word = "ab" * 1500
    chain = [("z" * length, 2**length) for length in range(3, 30)]
    records = [
        ("carta", 2),
        ("carta", 1),
        ("corta", 6),
        ("carte", 6),
        (None, 9),
        ("solo", None),
        *chain,
    ]
    actual = rows(
        group_spelling_variants(
            table(
                spark, [*records, (long_word, 3), (f"{long_word}c", 9)], WORD_COUNTS_DDL
            )
        )
    )
    by_word = {word: tuple(rest) for word, *rest in actual}
    assert len(actual) == len(chain) + 6
    assert by_word["carta"] == ("carte", "carte", 3, 2, 6)
    assert by_word["solo"] == (None, "solo", 0, 0, None)
    assert by_word["zzz"] == ("zzzz", "z" * 29, 8, 1, 16)
    assert by_word[long_word] == (f"{long_word}c", f"{long_word}c", 3, 1, 9)


def test_tokenizes_latin_letters_and_lowercases_only_ascii(spark):
    text = "ÉCOLE école Maison,maison-MAISON cœurs tiny 12345"
    documents_df = table(
        spark, [(1, text), (1, text), (None, "école " * 100_000), (2, None), (3, "")]
    )
    counts_df = count_words(extract_word_occurrences(documents_df), min_count=2)
    assert rows(counts_df) == [("maison", 6), ("École", 2), ("école", 100_002)]


def test_empty_input_returns_no_rows(spark):
    assert group_spelling_variants(
        count_words(extract_word_occurrences(table(spark, [])))
    ).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_table(
        queries.spelling_variants(spark, data_dir),
        run_sql(data_dir, statements.SPELLING_GROUPS_SQL),
    )
