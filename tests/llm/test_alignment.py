"""Test cross-tokenizer alignment against a naive byte-range comparison. All edge-case texts are synthetic."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import queries
from shelfpulse.llm.alignment import (
    align_tokens,
    encode_corpus,
    count_links,
    compute_link_support,
)
from shelfpulse.llm.encoders import Encoder, TokenizerFile, encode_to_packed_ids
from shelfpulse.llm.galloping import Intersection, galloping_search
from tests.llm.corpus import read_input_rows, random_text, table
from tests.support import sort_nulls_first, rows

TOKENIZER_PATHS = [
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in queries.ALIGNED_TOKENIZERS
]
TOKENIZER_FILES = [TokenizerFile.read(path) for path in TOKENIZER_PATHS]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces \n\n and\ttabs \r\n ",
    "it's <|endoftext|> and </s><s><unk> <0x41>",
    "a block ▁ that the pieces take for a space",
    "日本語のテキスト 🛒🛒 e\u0301 \x00\x1f \x85 \xa0 \xa0x",
    "-" * 300 + " " * 300 + "1" * 300,
]


class ReferenceAligner:
    """Reference implementation that encodes whole texts and maps each byte to its token in both tokenizations."""

    def __init__(self) -> None:
        self.a = tokenizers.Tokenizer.from_file(TOKENIZER_PATHS[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])

    def ids(self, text: str | None) -> tuple[list[int], list[int]]:
        if (
            not text
            or b"".join(map(self.piece_bytes, self.b.encode(text)))
            != f" {text}".encode()
        ):
            return [], []
        return self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(
            text
        )

    def piece_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(self, text: str | None) -> dict:
        a, b = self.ids(text)
        sizes = [len(self.a.id_to_token(token)) for token in a], [
            len(self.piece_bytes(token)) for token in b
        ]
        byte_to_token = (
            [index for index, size in enumerate(side) for _ in range(size)]
            for side in sizes
        )
        links = sorted(set(zip(*byte_to_token, strict=True)))
        a_ends, b_ends = (
            {end: count for count, end in enumerate(accumulate(side), 1)}
            for side in sizes
        )
        cuts = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
        groups = [(a[i:k], b[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *cuts])]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        pairs = [(a[i], b[j]) for i, j in links]
        return {
            "a": a,
            "b": b,
            "cuts": cuts,
            "links": links,
            "pairs": pairs,
            "written": serialized,
        }


@pytest.fixture(scope="module")
def plain() -> ReferenceAligner:
    return ReferenceAligner()


@pytest.fixture(scope="module")
def encoders() -> list[Encoder]:
    return [Encoder(file) for file in TOKENIZER_FILES]


def unpacked(packed: pa.Array) -> list[list[int]]:
    return [np.frombuffer(ids, np.uint16).tolist() for ids in packed.to_pylist()]


def reference_support(alignments: list[dict]) -> list[tuple]:
    counts = Counter(pair for document in alignments for pair in set(document["pairs"]))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            len(pairs),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
        )
        for pairs in (document["pairs"] for document in alignments)
    ]


@given(st.sets(st.integers(1, 3000)), st.sets(st.integers(1, 3000)), st.integers(1, 40))
def test_galloping_matches_brute_force_range_comparison(a_offsets, b_offsets, stride):
    a = sorted(a_offsets | {3001})
    b = sorted(b_offsets | {3001} | set(range(stride, 3000, stride)))
    assert (
        galloping_search(np.array(b), np.array(a)).tolist()
        == np.searchsorted(a, b).tolist()
    )
    for left, right in ((a, b), (b, a)):
        intersection = Intersection.of(np.array(left), np.array(right))
        overlap = np.maximum.outer(
            [0, *left[:-1]], [0, *right[:-1]]
        ) < np.minimum.outer(left, right)
        assert np.array_equal(intersection.links(), np.nonzero(overlap))
        assert np.array_equal(
            intersection.cuts(), np.add(np.nonzero(np.equal.outer(left, right)), 1)
        )


@settings(max_examples=400, deadline=None)
@given(
    st.text(
        st.sampled_from(
            list("  \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u180e'stab1..,é日🛒▁")
        ),
        max_size=30,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(plain, encoders, text):
    a, b = map(
        unpacked,
        encode_to_packed_ids(pa.array([text, None, text], pa.string()), encoders),
    )
    assert list(zip(a, b)) == [plain.ids(text), ([], []), plain.ids(text)]


def test_cross_word_tokens_fall_back_to_whole_text_encoding(plain, encoders):
    model = tokenizers.models.BPE({"Ġ": 0, "a": 1, "aĠ": 2}, [("a", "Ġ")])
    tokenizer = tokenizers.Tokenizer(model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    encoder = Encoder(TokenizerFile(".json", tokenizer.to_str().encode()))
    bpe_ids, piece_ids = map(
        unpacked, encode_to_packed_ids(pa.array(["a a", "a b"]), [encoder, encoders[1]])
    )
    assert (bpe_ids, piece_ids) == ([[0, 2, 1], []], [plain.b.encode("a a"), []])


def test_edge_case_rows_match_reference_alignment(spark, plain):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 80_000, "de"),
        *(random_text(rng, 40, lang) for lang in ("en", "ru") * 5),
    ]
    records = [*enumerate(texts), (4, texts[4]), (4, "same id"), (None, "no id")]
    corpus_df = encode_corpus(table(spark, records), *TOKENIZER_FILES)
    references = [plain.align(text) for _, text in records]

    def to_tuple(row) -> tuple:
        links = [
            (i, j)
            for i, bounds in enumerate(zip(row.first_b, row.last_b))
            for j in range(bounds[0], bounds[1] + 1)
        ]
        return (
            row.doc_id,
            row.a_ids,
            row.b_ids,
            list(zip(row.a_cuts, row.b_cuts)),
            links,
            row.groups,
        )

    actual = align_tokens(corpus_df).collect()
    expected = [
        (ref["a"], ref["b"], ref["cuts"], ref["links"], ref["written"])
        for ref in references
    ]
    assert sort_nulls_first(map(to_tuple, actual)) == sort_nulls_first(
        (doc_id, *fields) for (doc_id, _), fields in zip(records, expected)
    )

    expected_support = sort_nulls_first(
        (doc_id, *metrics)
        for (doc_id, _), metrics in zip(records, reference_support(references))
    )
    counts_df = count_links(corpus_df)
    for broadcast_threshold in (0, 50, 10**6):
        assert (
            rows(
                compute_link_support(corpus_df, counts_df, broadcast_threshold).drop(
                    "row_id"
                )
            )
            == expected_support
        )


def test_links_missing_from_counts_have_zero_support(spark):
    corpus_df = encode_corpus(table(spark, [(1, "one two three")]), *TOKENIZER_FILES)
    assert rows(
        compute_link_support(corpus_df, count_links(corpus_df).limit(0)).drop("row_id")
    ) == [(1, 3, 0, 0)]


def test_empty_input_returns_empty_results(spark):
    corpus_df = encode_corpus(table(spark, []), *TOKENIZER_FILES)
    counts_df = count_links(corpus_df)
    assert (
        align_tokens(corpus_df).isEmpty()
        and counts_df.isEmpty()
        and compute_link_support(corpus_df, counts_df).isEmpty()
    )


def test_query_matches_reference_alignment(spark, data_dir, plain):
    documents = read_input_rows(data_dir, "documents", "doc_id", "text")
    references = [plain.align(text) for _, text in documents]
    expected = [
        (
            doc_id,
            len(ref["a"]),
            len(ref["b"]),
            len(ref["cuts"]),
            *support,
            digest if ref["a"] else "",
        )
        for (doc_id, _), ref, support in zip(
            documents, references, reference_support(references)
        )
        for digest in [hashlib.sha256(ref["written"].encode()).hexdigest()]
    ]
    assert rows(queries.token_alignment(spark, data_dir)) == sort_nulls_first(expected)
