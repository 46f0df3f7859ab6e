"""Tests for secret detection. All credentials are synthetic, generated from random characters."""

import hashlib
import math
import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.automata import Automaton, infer_automaton
from shelfpulse.llm.secrets import (
    SecretFormat,
    SecretModel,
    find_secrets,
    fit_secret_formats,
    merge_overlapping_spans,
    redact_secrets,
    extract_rule_credentials,
    find_rule_spans,
)
from tests.llm.corpus import read_input_rows, random_text, table
from tests.support import rows

CREDENTIALS_DDL = "kind string, value string"


def random_access_key(rng: random.Random, prefix: str = "AKIA") -> str:
    return prefix + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16))


def random_service_key(rng: random.Random) -> str:
    return "svc_test_" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=24)
    )


def reference_spans(text: str, group: int = 2) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    return spans + [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]


def test_state_merging_preserves_fixed_prefix_and_generalises_random_suffix():
    rng = random.Random(1)
    automaton = infer_automaton([random_access_key(rng) for _ in range(300)])
    assert len(automaton.steps) < 25
    assert all(
        sum(2**-cost for cost, _ in state.values()) == pytest.approx(1)
        for state in automaton.steps
    )
    assert (
        automaton.bits(random_access_key(rng))
        < 16 * math.log2(36) + 12
        < automaton.bits(random_access_key(rng, "BZZB"))
    )
    assert automaton.bits(random_access_key(rng).lower()) == math.inf


def test_rule_spans_match_reference_on_random_fragments():
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "Z9Z9Z9",
        "0123abcd" * 2,
        "😀",
        " ",
        "x",
    ]
    for text in ("".join(rng.choices(fragments, k=25)) for _ in range(2000)):
        assert [span[:3] for span in find_rule_spans(text)] == reference_spans(text)


def test_detects_keys_without_keyword_by_format(spark):
    rng = random.Random(3)
    credentials = [("service", random_service_key(rng)) for _ in range(80)] + [
        (None, "x"),
        ("service", None),
        ("blank", ""),
    ]
    bare_key = random_service_key(rng)
    hex_token = rng.randbytes(20).hex()
    benign_text = "svc_test_ 4845168114407329 internationalisation /usr/share/doc/some-package/readme_first"
    texts = [
        f"😀 {random_text(rng, 60_000)} {bare_key}.",
        f'token = "{hex_token}"',
        benign_text,
        None,
        "",
    ]
    documents = table(spark, [*enumerate(texts), (4, ""), (None, bare_key)])
    scanned = find_secrets(
        documents,
        fit_secret_formats(table(spark, credentials, CREDENTIALS_DDL), documents),
    )
    assert scanned.columns == [*documents.columns, "secrets"]

    detections = [
        [(span.kind, span.format, text[span.start : span.end]) for span in spans]
        for _, text, spans in rows(scanned, "doc_id", "text", "secrets")
    ]
    expected_inferred = [("inferred", "service", bare_key)]
    assert detections == [
        expected_inferred,
        expected_inferred,
        [("assign", None, hex_token), ("hex", None, hex_token)],
        [],
        [],
        [],
        [],
    ]
    expected_redacted = [
        "*",
        texts[0].replace(bare_key, "*"),
        'token = "*"',
        benign_text,
        None,
        "",
        "",
    ]
    assert [
        text for _, text in rows(redact_secrets(scanned, "*"), "doc_id", "text")
    ] == expected_redacted


def test_learns_formats_from_rule_matches(spark):
    rng = random.Random(4)
    texts = [
        f"{random_text(rng, 200)} secret: {random_service_key(rng)}" for _ in range(40)
    ] + [f"use {random_service_key(rng)} here"]
    documents = table(spark, list(enumerate(texts)))
    scanned = find_secrets(
        documents, fit_secret_formats(extract_rule_credentials(documents), documents)
    )
    assert [kinds for _, kinds in rows(scanned, "doc_id", "secrets.kind")] == [
        ["assign"]
    ] * 40 + [["inferred"]]


@pytest.mark.parametrize(
    "layout",
    ["########", "###########", "#####.####.#####", "####=####==", "####!####$####"],
)
def test_detects_short_and_punctuated_keys_by_format(spark, layout):
    rng = random.Random(5)

    def generate_key() -> str:
        return re.sub("#", lambda _: rng.choice(string.digits), "KQ" + layout[2:])

    bare_key = generate_key()
    texts = [
        f"{random_text(rng, 5000)} {bare_key} {random_text(rng, 9)}",
        f"Use {bare_key}.",
        f"value={bare_key}",
        f"so...{bare_key}...on",
        bare_key,
    ]
    documents = table(spark, list(enumerate(texts)))
    model = fit_secret_formats(
        table(spark, [("pin", generate_key()) for _ in range(300)], CREDENTIALS_DDL),
        documents,
    )
    for _, text, spans in rows(
        find_secrets(documents, model), "doc_id", "text", "secrets"
    ):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == [
            ("inferred", bare_key)
        ]


def random_delimited_string(
    rng: random.Random,
    num_segments: int,
    alphabet: str = string.digits,
    delimiters: str = ".",
) -> str:
    segments = (
        "".join(rng.choices(alphabet, k=rng.randint(1, 3))) + rng.choice(delimiters)
        for _ in range(num_segments)
    )
    return "".join(segments)[:-1]


def reference_best_scores(
    text: str, model: SecretModel, min_bits: float
) -> dict[int, float]:
    """Score every substring between token boundaries and return the best score of at least `min_bits` per end offset."""
    boundaries = [
        pos
        for pos in range(len(text) + 1)
        if not re.fullmatch(r"[\w+/-]{2}", text[max(pos - 1, 0) : pos + 1], re.A)
    ]
    scored = sorted(
        (model.best_format(text[start:end])[1], end)
        for start, end in combinations(boundaries, 2)
    )
    return {end: score for score, end in scored if score >= min_bits}


@pytest.mark.parametrize("seed", range(6))
def test_likely_tokens_match_brute_force_scoring(seed):
    rng = random.Random(seed)
    factories = {
        "numbers": lambda: random_delimited_string(
            rng, rng.randint(3, 9), "0000011123"
        ),
        "mixed": lambda: random_delimited_string(
            rng, rng.randint(2, 12), "aaab1XZ", "..=é"
        ),
        "prefixed": lambda: f"X.Z={random_delimited_string(rng, 4, 'ab01')}",
    }
    formats = {
        kind: SecretFormat.infer([factory() for _ in range(200)])
        for kind, factory in factories.items()
    }
    model = SecretModel(formats, np.random.default_rng(seed).uniform(1, 12, 256 * 256))
    token_count = 0
    fragment_factories = [
        *factories.values(),
        lambda: random_delimited_string(rng, 3),
        lambda: random_delimited_string(rng, 2, "fe9"),
    ]
    for _ in range(30):
        text = "".join(
            rng.choice(fragment_factories)()
            + rng.choice(["", ".", ".", "..", "=", " ", "😀"])
            for _ in range(8)
        )
        tokens = sorted(model.likely_tokens(text, 20), key=lambda token: token.score)
        assert {token.end: token.score for token in tokens} == pytest.approx(
            reference_best_scores(text, model, 20)
        )
        assert all(
            formats[token.format].bits(text[token.start : token.end]) < math.inf
            for token in tokens
        )

        spans = merge_overlapping_spans(text, model.likely_tokens(text, 20))
        span_offsets, token_offsets = (
            {pos for match in matches for pos in range(match.start, match.end)}
            for matches in (spans, tokens)
        )
        assert span_offsets <= token_offsets and {
            text[pos] for pos in token_offsets - span_offsets
        } <= {"."}
        assert len(span_offsets) == sum(span.end - span.start for span in spans)
        token_count += len(tokens)
    assert token_count > 100


@pytest.mark.parametrize("digits", [string.digits, "1"])
def test_scan_is_linear_on_long_dotted_text_after_training_on_long_dotted_tokens(
    monkeypatch, digits
):
    rng = random.Random(6)
    examples = [random_delimited_string(rng, 275, digits) for _ in range(10)] + [
        random_access_key(rng) for _ in range(100)
    ]
    model = SecretModel({"long": SecretFormat.infer(examples)}, np.full(256 * 256, 8.0))
    segments_read = []
    original_read = Automaton.read
    monkeypatch.setattr(
        Automaton,
        "read",
        lambda self, segment, state: segments_read.append(segment)
        or original_read(self, segment, state),
    )
    text = "1." * 50_000 + "1"
    assert [
        (span.start, span.end)
        for span in merge_overlapping_spans(text, model.likely_tokens(text, 20))
    ] == [(0, len(text))]
    assert sum(map(len, segments_read)) <= 4 * len(text)


def test_overwrites_existing_secrets_column(spark):
    documents = table(
        spark, [(1, "nothing here", "old")], "doc_id long, text string, secrets string"
    )
    scanned = find_secrets(
        documents, fit_secret_formats(extract_rule_credentials(documents), documents)
    )
    assert scanned.columns == documents.columns and scanned.first().secrets == []


def test_empty_input_returns_empty_result(spark):
    empty_df = table(spark, [])
    assert find_secrets(
        empty_df, fit_secret_formats(extract_rule_credentials(empty_df), empty_df)
    ).isEmpty()


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f'😀 Token = "{"0a" * 16}"', "token=AKIA" + "Z9" * 6, "TOKEN=short", None]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    expected_spans = ["assign:2:43,hex:11:43", "assign:0:22,access:6:22", "", ""]
    expected = [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(expected_spans)
    ]
    assert (
        rows(
            queries.secret_scan(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
        )
        == expected
    )


def test_secret_scan_query_matches_reference_regexes(spark, data_dir):
    texts = dict(read_input_rows(data_dir, "documents", "doc_id", "text"))
    result = queries.secret_scan(spark, data_dir).collect()
    assert len(result) == len(texts) and any(row.spans for row in result)
    for row in result:
        spans = sorted(
            reference_spans(texts[row.doc_id] or "", group=0), key=lambda span: span[1]
        )
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("inferred")
        ] == expected_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
