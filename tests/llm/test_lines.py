import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from string import ascii_lowercase

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    levenshtein,
    lit,
    raise_error,
)

from shelfpulse import session
from shelfpulse.llm import frames, lines, queries
from shelfpulse.llm.line_keys import reed_muller_masks
from shelfpulse.llm.lines import (
    LineMatchingConfig,
    drop_duplicate_lines,
    remove_duplicate_lines,
)
from tests.llm.corpus import (
    find_connected_components,
    read_input_rows,
    random_text,
    table,
    replace_random_word,
)
from tests.support import rows


def normalised(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def simhash(form: str) -> int:
    weighted_hashes = []
    for word, next_word in pairwise([*dict.fromkeys(form.split()), ""]):
        word_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        weighted_hashes.append(
            (
                (
                    xxhash.xxh64_intdigest(next_word.encode(), word_hash)
                    if len(word) <= 6
                    else word_hash
                ),
                min(len(word), 15),
            )
        )
    bit_sums = [
        sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def edit_distance(left: str, right: str) -> int:
    right_chars = np.array(list(right))
    positions = np.arange(len(right) + 1)
    row = positions
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


def reference_dedup(texts: list[str], config: LineMatchingConfig) -> list[str]:
    forms = {
        form for text in texts for form in map(normalised, text.split("\n")) if form
    }

    def is_near_duplicate(left: str, right: str) -> bool:
        max_distance = max(len(left), len(right)) * (1 - config.min_similarity) + 1e-9
        return (
            abs(len(left) - len(right)) <= max_distance
            and edit_distance(left, right) <= max_distance
        )

    components = find_connected_components(
        forms, (pair for pair in combinations(forms, 2) if is_near_duplicate(*pair))
    )
    seen = set()
    result = []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            if (
                component := components.get(normalised(line))
            ) is None or component not in seen:
                kept_lines.append(line)
            seen.add(component)
        result.append("\n".join(kept_lines))
    return result


@pytest.mark.parametrize("crowd_size", [2, 1000])
def test_matches_brute_force_regardless_of_hot_bucket_threshold(spark, crowd_size):
    rng = random.Random(1)
    pool = [random_text(rng, rng.randint(1, 30)) for _ in range(12)]
    for _ in range(150):
        line = rng.choice(pool)
        shuffled = " ".join(rng.sample(line.split(), len(line.split())))
        pool.append(
            rng.choice(
                [
                    replace_random_word(rng, line),
                    f"so {line}",
                    shuffled,
                    f"-- {line.upper()}!",
                ]
            )
        )
    texts = ["\n".join(rng.choices([*pool, "", "***"], k=5)) for _ in range(60)]
    config = LineMatchingConfig(crowd_size=crowd_size)
    result = rows(
        remove_duplicate_lines(table(spark, list(enumerate(texts))), config),
        "doc_id",
        "text",
    )
    assert [text for _, text in result] == reference_dedup(texts, config)
    assert reference_dedup(texts, config) != reference_dedup(
        texts, LineMatchingConfig(min_similarity=1)
    )


def test_removes_edited_lines_based_only_on_edit_similarity(spark):
    # The lines and their typos are synthetic.
    rng = random.Random(5)

    def add_typos(line: str, num_typos: int) -> str:
        for pos in sorted(rng.sample(range(len(line)), num_typos), reverse=True):
            line = line[:pos] + rng.choice(["", "q", f"q{line[pos]}"]) + line[pos + 1 :]
        return line

    texts = []
    for word_count in (1, 2, 3, 5, 8, 15, 30) * 5:
        line = edited = random_text(rng, word_count)
        for _ in range(1 + word_count // 10):
            edited = replace_random_word(rng, edited)
        texts += [line, edited, add_typos(line, 1), add_typos(line, 2)]
    for length in (5, 10, 20, 60):
        cjk_line = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(length))
        texts += [cjk_line, add_typos(cjk_line, length // 5)]
    expected = reference_dedup(texts, LineMatchingConfig())
    result = rows(
        remove_duplicate_lines(table(spark, list(enumerate(texts)))), "doc_id", "text"
    )
    assert [text for _, text in result] == expected
    assert expected.count("") > len(texts) / 2


WORD_EDITS = {
    "suffix": lambda word, pos, letter: f"{word}s",
    "prefix": lambda word, pos, letter: letter + word,
    "insertion": lambda word, pos, letter: word[:pos] + letter + word[pos:],
    "deletion": lambda word, pos, letter: word[:pos] + word[pos + 1 :],
    "replacement": lambda word, pos, letter: word[:pos] + letter + word[pos + 1 :],
}


def test_recall_across_line_lengths_when_every_word_is_edited(spark):
    # The words and their typos are synthetic.
    rng, texts, cases = random.Random(8), [], []
    vocabulary = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 9))) for _ in range(5000)
    ]
    for word_count, edit_type, _ in product(
        (1, 2, 3, 5, 6, 7, 12, 30, 100), WORD_EDITS, range(30)
    ):
        words = rng.sample(vocabulary, word_count)
        edited = [
            WORD_EDITS[edit_type](
                word, rng.randrange(len(word)), rng.choice(ascii_lowercase)
            )
            for word in words
        ]
        texts += [" ".join(words), " ".join(edited)]
        cases.append((word_count, edit_type))
    removed_counts = dict(
        rows(
            remove_duplicate_lines(table(spark, list(enumerate(texts)))),
            "doc_id",
            "lines_removed",
        )
    )

    hits_by_category = defaultdict(list)
    for i, case in enumerate(cases):
        for category in case:
            hits_by_category[category].append(removed_counts[2 * i + 1])
    recall = {category: np.mean(hits) for category, hits in hits_by_category.items()}
    assert min(recall.values()) >= 0.9, recall
    assert not any(
        removed_counts[2 * i]
        for i, (word_count, _) in enumerate(cases)
        if word_count > 1
    )


@pytest.mark.parametrize("words", [3, 6, 8, 12])
def test_reed_muller_masks_cover_all_bit_patterns_for_any_three_words(words):
    masks = reed_muller_masks(words)
    assert {0, 2**words - 1} <= set(masks) and len(masks) < 4 * words
    for positions in combinations(range(words), 3):
        assert len({tuple(mask >> n & 1 for n in positions) for mask in masks}) == 8


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        random_text(random.Random(word_count), word_count)
        for word_count in range(1, 40)
    ]
    result = rows(
        lines.fingerprint_lines(table(spark, list(enumerate(texts)))),
        "doc_id",
        "fingerprint",
    )
    assert [fingerprint % 2**64 for _, fingerprint in result] == list(
        map(simhash, texts)
    )


def test_trimming_common_prefix_and_suffix_preserves_edit_distance(spark):
    short_lines = [
        " ".join(words)
        for word_count in range(1, 5)
        for words in product(["a", "ab", "é"], repeat=word_count)
    ]
    common_text = random_text(random.Random(10), 50)
    cases = [
        *product(short_lines, short_lines),
        (f"{common_text} one {common_text}", f"{common_text} two more {common_text}"),
    ]
    pairs = spark.createDataFrame(cases, "line string, other string")
    trimmed = pairs.select(
        "*", inline(array(lines._middles(col("line"), col("other"))))
    )
    assert trimmed.where(
        "levenshtein(line, other) <> levenshtein(own, theirs)"
    ).isEmpty()
    assert trimmed.where(
        lines._edits_at_most(col("own"), col("theirs")) < levenshtein("own", "theirs")
    ).isEmpty()
    assert rows(trimmed.where("length(line) > 100"), "own", "theirs") == [
        ("one", "two more")
    ]


def test_verifies_long_passage_edits_and_per_word_typos_without_levenshtein(
    spark, monkeypatch
):
    # The lines and their typos are synthetic.
    rng = random.Random(11)
    line = random_text(rng, 3000)
    texts = [line, " ".join(f"q{word[1:]}" for word in line.split())]
    for passages in (
        ("", random_text(rng, 300)),
        (random_text(rng, 200), random_text(rng, 300)),
    ):
        head, tail = random_text(rng, 100), random_text(rng, 3000)
        left, right = (
            " ".join(f"{marker} {head} {passage} {tail} {marker}".split())
            for marker, passage in zip("ab", passages)
        )
        texts += [left, right, right, left]
    expected = [(i + 1, i) for i in range(0, len(texts), 2)]
    pairs = spark.createDataFrame(expected, "node long, lower long")
    forms = spark.createDataFrame(list(enumerate(texts)), "form long, line string")

    def stub_levenshtein(name: str, *args, original=call_function):
        return lit(-1) if name == "levenshtein" else original(name, *args)

    monkeypatch.setattr(F, "call_function", stub_levenshtein)
    assert rows(lines._verified(pairs, forms, LineMatchingConfig())) == expected


def test_cheap_bounds_short_circuit_word_replacements_and_dissimilar_lines(
    spark, monkeypatch
):
    rng = random.Random(12)
    line = random_text(rng, 100)
    edited = " ".join(
        "é" if n % 10 == 0 else word for n, word in enumerate(line.split())
    )
    texts = [line, f"{edited} and more", random_text(rng, 101)]
    pairs = spark.createDataFrame([(1, 0), (2, 0)], "node long, lower long")
    forms = spark.createDataFrame(list(enumerate(texts)), "form long, line string")
    monkeypatch.setattr(
        lines, "_edits_at_most", lambda left, _: raise_error(left).cast("int")
    )
    assert rows(lines._verified(pairs, forms, LineMatchingConfig())) == [(1, 0)]


def test_cheap_bounds_hold_for_all_pairs_of_short_lines(spark):
    short_lines = [
        " ".join(words)
        for word_count in range(1, 5)
        for words in product(["a", "ab", "é"], repeat=word_count)
    ]
    pairs = spark.createDataFrame(
        list(product(short_lines, short_lines)), "line string, other string"
    )
    cols = col("line"), col("other")
    assert pairs.where(
        lines._word_replacement_cost(*cols) < levenshtein(*cols)
    ).isEmpty()
    assert pairs.where(
        lines._unshared_word_cost(*cols) > lines._edits_at_most(*cols)
    ).isEmpty()


def test_corpus_is_tokenised_once(spark, monkeypatch):
    plans, original_write = [], frames._written

    def record_plan(df, path):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_write(df, path)

    monkeypatch.setattr(frames, "_written", record_plan)
    line = random_text(random.Random(13), 30)
    assert rows(
        drop_duplicate_lines(table(spark, [(1, line), (2, f"{line} too")])), "doc_id"
    ) == [(1,)]
    assert (
        sum(lines.WORD_PATTERN in plan and "wanted" not in plan for plan in plans) == 1
    )


def test_rarest_words_match_reference_ranking(spark):
    rng = random.Random(14)
    vocabulary = ["x" * length for length in range(1, 60)]
    word_lists = [
        [*rng.choices(vocabulary, range(1, 60), k=rng.randint(5, 20)), f"only{n}"]
        for n in range(40)
    ]
    doc_freq = Counter(word for words in word_lists for word in set(words))

    def rarity_key(word: str) -> tuple[int, int]:
        word_hash = xxhash.xxh64_intdigest(
            bytes(4), xxhash.xxh64_intdigest(word.encode(), 42)
        )
        return doc_freq[word].bit_length(), word_hash ^ 2**63

    expected = [
        [
            len(word)
            for word in sorted(set(words), key=rarity_key)
            if doc_freq[word] > 1
        ][:6]
        for words in word_lists
    ]
    _, features = lines._materialize_line_features(
        table(spark, list(enumerate(map(" ".join, word_lists)))), LineMatchingConfig()
    )
    assert sorted(row.weights for row in features.collect()) == sorted(expected)


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    pair_counts, original_verify = [], lines._verified

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(lines, "_verified", record_pair_count)
    template = random_text(random.Random(2), 100)
    deduplicated = drop_duplicate_lines(
        table(spark, [(n, f"{template} {n}") for n in range(3000)])
    )
    assert rows(deduplicated, "doc_id") == [(0,)]
    assert sum(pair_counts) < 10 * 3000


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the output row count of each join within hot buckets after the first pivot."""
    counts = []
    for name in ("_with_pivots", "_within_reach"):

        def record_row_count(*args, join=getattr(lines, name)):
            pairs = join(*args)
            counts.append(pairs.count())
            return pairs

        monkeypatch.setattr(lines, name, record_row_count)
    return counts


def make_fuzzy_variants() -> list[str]:
    rng = random.Random(6)
    base_words = random_text(rng, 40).split()
    edit_positions = (rng.sample(range(40), 5) for _ in range(1200))
    return [
        " ".join(
            random_text(rng, 1) if n in positions else word
            for n, word in enumerate(base_words)
        )
        for positions in edit_positions
    ]


def test_first_pivots_cluster_fuzzy_variants(spark, joined_rows):
    assert rows(
        drop_duplicate_lines(table(spark, list(enumerate(make_fuzzy_variants())))),
        "doc_id",
    ) == [(0,)]
    assert not joined_rows


def test_additional_pivots_cluster_fuzzy_variants_without_outline_keys(
    spark, joined_rows, monkeypatch
):
    monkeypatch.setattr(
        lines,
        "outline_keys",
        lambda *args, original=lines.outline_keys: original(*args).limit(0),
    )
    variants = make_fuzzy_variants()
    assert rows(
        drop_duplicate_lines(table(spark, list(enumerate(variants)))), "doc_id"
    )[0] == (0,)
    assert 0 < sum(joined_rows) < 20 * len(variants)


def test_dissimilar_clusters_in_same_bucket_avoid_all_pairs_comparison(
    spark, joined_rows
):
    rng = random.Random(7)
    words = random_text(rng, 60).split()
    shuffled_lines = [" ".join(rng.sample(words, len(words))) for _ in range(3)]
    deduplicated = drop_duplicate_lines(
        table(spark, [(n, f"{shuffled_lines[n % 3]} {n}") for n in range(1500)])
    )
    assert rows(deduplicated, "doc_id") == [(0,), (1,), (2,)]
    assert 0 < sum(joined_rows) < 500 * 500


def test_repeated_phrase_does_not_dominate_fingerprint(spark):
    rng = random.Random(4)
    documents = table(
        spark,
        [(doc_id, random_text(rng, 30) + " go team" * 300) for doc_id in range(50)],
    )
    assert len(set(rows(lines.fingerprint_lines(documents), "fingerprint"))) == 50


def test_handles_edge_case_rows(spark):
    long_line = random_text(random.Random(3), 50_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a b\n\n}\nA, b.\r\n}"),
        (None, "same"),
        (4, "same\nown"),
        (4, "same\nown"),
    ]
    documents = table(
        spark,
        [
            *edge_cases,
            (4, "other\nsame"),
            (5, "same\n"),
            (6, long_line),
            (7, f"{long_line} and\nend"),
        ],
    )
    deduplicated = drop_duplicate_lines(documents)
    assert deduplicated.columns == documents.columns
    expected = [
        (None, "same"),
        (1, None),
        (2, ""),
        (3, "a b\n\n}\n}"),
        (4, "other"),
        (4, "own"),
        (4, "own"),
    ]
    assert rows(deduplicated, "doc_id", "text") == [
        *expected,
        (6, long_line),
        (7, "end"),
    ]


def test_handles_document_with_many_lines(spark):
    text = "\n".join(f"line {i % 7} comes again and again " * 5 for i in range(40_000))
    assert rows(
        remove_duplicate_lines(table(spark, [(1, text)]), LineMatchingConfig(1.0)),
        "lines_removed",
    ) == [(39_993,)]


def test_cleans_up_intermediate_files_except_line_removals(
    spark, tmp_path, monkeypatch
):
    session.shared_folder(spark)
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    line = random_text(random.Random(9), 30)
    assert rows(
        drop_duplicate_lines(table(spark, [(1, line), (2, f"{line} too")])), "doc_id"
    ) == [(1,)]
    assert [
        path.name.rpartition("-")[0] for path in (tmp_path / "shelfpulse").iterdir()
    ] == ["line-removals"]


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_lines(table(spark, [])).isEmpty()


def test_line_dedup_query_leaves_no_duplicate_lines(spark, data_dir):
    texts = dict(read_input_rows(data_dir, "documents", "doc_id", "text"))
    result = queries.line_dedup(spark, data_dir).collect()
    output_forms = [
        form
        for row in result
        for form in map(normalised, (row.text or "").split("\n"))
        if form
    ]
    input_forms = {
        normalised(line) for text in texts.values() for line in (text or "").split("\n")
    }
    assert len(result) == len(texts) and len(output_forms) == len(
        set(output_forms)
    ) > 0.9 * len(input_forms)
    assert all(
        (row.text == texts[row.doc_id]) == (row.lines_removed == 0) for row in result
    )
