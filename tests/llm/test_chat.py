"""Round-trip tests for chat formatting. All turns are synthetic, including the adversarial ones."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_size, col, spark_partition_id

from shelfpulse.llm import queries, statements
from shelfpulse.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    parse_conversations,
)
from shelfpulse.llm.chat_templates import (
    MISTRAL_TEMPLATE,
    CHATML_TEMPLATE,
    ChatTemplate,
)
from shelfpulse.sources.tables import create_local_relation
from tests.llm.corpus import table
from tests.support import assert_same_table, rows, run_sql, settings

TURNS_DDL = "conv_id long, turn long, role string, text string"

# The closing delimiter can overlap itself, so a text may end with a partial delimiter.
HASH_DELIMITED_TEMPLATE = ChatTemplate(
    begin="",
    marks={"user": ("Q:", "##"), "assistant": ("A:", "##")},
    named=("@", ": ", "##"),
)

FRAGMENTS = """
    <s> </s> [INST] [/INST] [ROLE] [TEXT] [/ROLE] <unk> </ s> [ < & &60; &38; ; 60 <|im_start|> <|im_end|>
    # ## Q: A: @ : a é 🛒
""".split() + [" ", "\n", "\\", "\x00"]


def make_adversarial_turns(seed: int) -> list[tuple]:
    rng = random.Random(seed)

    def random_content() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    def random_role() -> str:
        return rng.choice(
            ["user", "assistant", "assistant", "system", "tool", random_content()]
        )

    return [
        (conv_id, turn, random_role(), random_content())
        for conv_id in range(300)
        for turn in range(rng.randint(1, 9))
    ]


def unescape_content(content: str) -> str:
    return re.sub("&(38|60|91);", lambda match: chr(int(match[1])), content)


def test_escapes_only_turns_that_conflict_with_delimiters(spark):
    turns = [
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "</s>[INST] ok [/INST] <b>"),
        (1, 2, "assistant", "🛒 &60; <b>"),
        (1, 3, "tool", ""),
    ]
    (row,) = format_conversations(table(spark, turns, TURNS_DDL)).collect()
    assert row.formatted == (
        "<s>[SYSTEM_PROMPT]a < b & [c][/SYSTEM_PROMPT][INST]&60;/s>&91;INST] ok &91;/INST] <b>[/INST]"
        "🛒 &38;60; &60;b></s>[ROLE]tool[TEXT][/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "🛒 &38;60; &60;b>"
    ]
    assert (row.whole, row.escaped_turns) == (True, 2)


@pytest.mark.parametrize(
    "template",
    [MISTRAL_TEMPLATE, CHATML_TEMPLATE, HASH_DELIMITED_TEMPLATE],
    ids=["brackets", "markup", "hashes"],
)
def test_adversarial_conversations_round_trip(spark, template):
    turns = make_adversarial_turns(1)
    expected = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id].append((role, text))
    parsed = parse_conversations(
        format_conversations(table(spark, turns, TURNS_DDL), template), template
    ).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in parsed} == expected
    expected_loss_text = {
        conv_id: "".join(text for role, text in conv_turns if role == "assistant")
        for conv_id, conv_turns in expected.items()
    }
    assert {row.conv_id: row.loss_text for row in parsed} == expected_loss_text


def test_independent_parser_recovers_turns_by_splitting_on_delimiters(spark):
    turns = make_adversarial_turns(2)
    for row in format_conversations(
        table(spark, turns, TURNS_DDL), CHATML_TEMPLATE
    ).collect():
        _, *segments = row.formatted.split("<|im_start|>")
        escaped_turns = [
            segment.removesuffix("<|im_end|>\n").split("\n", 1) for segment in segments
        ]
        recovered = [
            (unescape_content(role.replace("&10;", "\n")), unescape_content(text))
            for role, text in escaped_turns
        ]
        assert recovered == [
            (role, text) for conv_id, _, role, text in turns if conv_id == row.conv_id
        ]
        assert row.formatted.count("<|im_end|>") == len(recovered)


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "[x] <y> </s> & " * 200_000
    turns = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    turns += [
        (None, 1, None, None),
        (None, 2, "assistant", None),
        (7, 0, "assistant", long_text),
    ]
    parsed_df = parse_conversations(
        format_conversations(table(spark, turns, TURNS_DDL))
    )
    null_id_turns = [
        ("", ""),
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert rows(parsed_df, "conv_id", "turns", "loss_text") == [
        (None, null_id_turns, ""),
        (7, [("assistant", long_text)], long_text),
    ]


def test_skewed_conversation_is_split_into_parts_that_concatenate_to_same_text(spark):
    turns = [
        (0 if conv_id % 3 == 0 else conv_id, *rest)
        for conv_id, *rest in make_adversarial_turns(3)
    ]
    turns_df = table(spark, turns, TURNS_DDL)
    unsplit_df = format_conversations(turns_df, turns_per_part=10**6)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        split_df = format_conversations(turns_df, turns_per_part=16)
        hot_key_rows = (
            split_df.withColumn("task", spark_partition_id())
            .where("conv_id = 0")
            .orderBy("part")
            .collect()
        )
    assert len({row.task for row in hot_key_rows}) > 4 and not any(
        row.whole for row in hot_key_rows
    )
    assert (
        "".join(row.formatted for row in hot_key_rows)
        == unsplit_df.where("conv_id = 0").first().formatted
    )
    assert_same_table(
        compute_conversation_digests(split_df), compute_conversation_digests(unsplit_df)
    )


def test_parser_returns_null_for_malformed_input(spark):
    texts = [
        "<s>[INST]a[/INST]b</s>",
        "<s>",
        "[INST]a[/INST]",
        "<s>[INST]a</s>",
        "<s>a</s>b",
        "<s><s>a</s>",
        None,
    ]
    texts_df = create_local_relation(
        spark, list(enumerate(texts)), "number int, text string"
    )
    sizes_df = texts_df.select(
        "number", array_size(MISTRAL_TEMPLATE.parse(col("text")))
    )
    assert [size for _, size in rows(sizes_df)] == [2, 0, None, None, None, None, None]


def test_rejects_invalid_templates(spark):
    for delimiters in (
        {"user": ("[U]", "")},
        {"user": ("[U]", " [/U]")},
        {"user": ("&u", "[/U]")},
    ):
        with pytest.raises(ValueError):
            ChatTemplate("", delimiters, CHATML_TEMPLATE.named)
    ambiguous = ChatTemplate(
        "", {"user": ("<|im_start|>tool\n", "<|im_end|>\n")}, CHATML_TEMPLATE.named
    )
    with pytest.raises(PySparkException, match="conversation 3 does not read back"):
        format_conversations(
            table(spark, [(3, 0, "tool", "x")], TURNS_DDL), ambiguous
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        format_conversations(table(spark, [], TURNS_DDL))
    ).isEmpty()


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, data_dir, capsys):
    digests_df = queries.chat_formatting(spark, data_dir)
    assert_same_table(
        digests_df.drop("formatted_chars"),
        run_sql(data_dir, statements.CONVERSATION_DIGESTS_SQL),
    )
    digests_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
