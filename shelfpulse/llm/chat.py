"""Formatting conversations for supervised training, with built-in functions only.

A turn can hold anything, the template's own marks included. So each conversation is rendered, parsed again and
compared with its source. If they differ, the turns that do not read back are escaped one level further, until source
and parse are identical. Turns that cause no conflict stay exactly as they were written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    isnull,
    length,
    lit,
    raise_error,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from shelfpulse.llm.chat_templates import (
    MISTRAL_TEMPLATE,
    INITIALS,
    VERBATIM,
    ChatTemplate,
)
from shelfpulse.llm.frames import evaluate_once, materialize_for_join
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.ranking import number_rows

TURNS_PER_CHUNK = 128
TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
SPANS_DDL = "array<struct<start: int, end: int>>"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = MISTRAL_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render the rows `conv_id, turn, role, text` as one `formatted` text per conversation.

    `loss_spans` is the loss mask: the content of each turn of the `loss_roles`, in code points of `formatted`, from 0
    and with exclusive ends. `escaped_turns` counts the turns that needed escaping.

    A conversation of more than `turns_per_part` turns is not gathered in one task. It comes as several rows that are
    not `whole`; their texts, in the order of `part` from 0, join to the text that one row would have held.

    Turns follow `turn`, nulls last, and ties go by role and then text. A null role or text counts as empty, and a null
    `conv_id` as one conversation. Repeated rows are repeated turns. Texts of any length are kept whole, other columns
    are ignored, and an empty table gives no rows. A template under which no escaping helps fails the job.
    """
    turns = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    long_ones = (
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_part)
        .select("conv_id")
    )
    long_ones = materialize_for_join(long_ones, "long-conversations")
    short = lookup_join(turns, long_ones, ["conv_id"], "left_anti").withColumn(
        "part", lit(0)
    )
    numbered = number_rows(
        lookup_join(turns, long_ones, ["conv_id"], "left_semi"),
        ["conv_id"],
        TURN_SORT_COLUMNS,
    )
    long = numbered.withColumn(
        "part", floor((col("place") - 1) / turns_per_part).cast("int")
    )

    def gathered(rows: DataFrame, whole: bool) -> DataFrame:
        ordered = sort_array(collect_list(struct(*TURN_SORT_COLUMNS)))
        source = transform(
            ordered,
            lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
        )
        return (
            rows.groupBy("conv_id", "part")
            .agg(source.alias("turns"))
            .withColumn("whole", lit(whole))
        )

    parts = gathered(short, True).unionByName(gathered(long, False))
    begins = col("part") == 0
    settled = parts.withColumn(
        "levels", _choose_escape_levels(col("turns"), begins, template)
    )
    written = settled.withColumn(
        "written", zip_with("turns", "levels", template.write_turn)
    )
    return written.select(
        "conv_id",
        "part",
        "whole",
        _render_conversation(col("written"), begins, template).alias("formatted"),
        _compute_loss_spans(
            col("turns"), col("written"), begins, template, loss_roles
        ).alias("loss_spans"),
        size(array_remove("levels", VERBATIM)).alias("escaped_turns"),
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = MISTRAL_TEMPLATE
) -> DataFrame:
    """Add to a result of `format_conversations` what its text alone says: its `turns`, and the unescaped `loss_text`.

    `turns` is null for a text that does not fit the grammar.
    """
    text = col("formatted")

    def masked(span: Column) -> Column:
        return template.unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        )

    loss_text = array_join(transform("loss_spans", masked), "")
    return formatted.withColumns(
        {"turns": template.parse(text, col("part") == 0), "loss_text": loss_text}
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = MISTRAL_TEMPLATE
) -> DataFrame:
    """One row per conversation with the sizes and SHA-256 digests of what `read_back` finds, to audit an export.

    `turns_sha256` covers each role and each text followed by a line feed. A digest cannot be merged from pieces, so
    here, unlike in formatting, the parts of a long conversation meet in one row.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = parse_conversations(formatted, template).select(
        "conv_id",
        "part",
        "whole",
        size("turns").cast("long").alias("n_turns"),
        length("formatted").cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("turn_text"),
        "loss_text",
    )
    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    in_order = sort_array(collect_list(struct("part", "turn_text", "loss_text")))
    texts = (
        array_join(in_order[name], "").alias(name)
        for name in ("turn_text", "loss_text")
    )
    joined = parts.where("NOT whole").groupBy("conv_id").agg(*sums, *texts)
    return (
        parts.where("whole")
        .select(joined.columns)
        .union(joined)
        .select(
            "conv_id",
            "n_turns",
            sha2("turn_text", 256).alias("turns_sha256"),
            length("loss_text").cast("long").alias("loss_chars"),
            sha2("loss_text", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _render_turn(written: Column) -> Column:
    return concat(written["opening"], written["content"], written["closing"])


def _render_conversation(
    written: Column, begins: Column, template: ChatTemplate
) -> Column:
    return concat(
        when(begins, template.begin).otherwise(""),
        array_join(transform(written, _render_turn), ""),
    )


def _choose_escape_levels(
    turns: Column, begins: Column, template: ChatTemplate
) -> Column:
    """The level of escaping for each turn at which the rendered conversation first parses to its source."""

    def raised(turn: Column, level: Column) -> Column:
        alone = evaluate_once(_render_turn, template.write_turn(turn, level))
        reads_back = evaluate_once(
            lambda text: template.parse(text, False), alone
        ).eqNullSafe(array(turn))
        return when(reads_back, level).otherwise(level + 1)

    def attempt(state: Column, _: Column) -> Column:
        levels = state["levels"]
        text = _render_conversation(
            zip_with(turns, levels, template.write_turn), begins, template
        )
        identical = state["identical"] | evaluate_once(
            lambda it: template.parse(it, begins), text
        ).eqNullSafe(turns)
        return when(identical, outcome(levels, True)).otherwise(
            outcome(zip_with(turns, levels, raised), False)
        )

    def outcome(levels: Column, identical: bool) -> Column:
        return struct(levels.alias("levels"), lit(identical).alias("identical"))

    def settled(state: Column) -> Column:
        message = format_string(
            "the template is ambiguous: conversation %s does not read back", "conv_id"
        )
        return when(state["identical"], state["levels"]).otherwise(raise_error(message))

    start = outcome(array_repeat(lit(VERBATIM), size(turns)), False)
    return aggregate(sequence(lit(VERBATIM), lit(INITIALS)), start, attempt, settled)


def _compute_loss_spans(
    turns: Column,
    written: Column,
    begins: Column,
    template: ChatTemplate,
    roles: Sequence[str],
) -> Column:
    def step(state: Column, place: Column) -> Column:
        start = state["reached"] + length(written[place]["opening"])
        end = start + length(written[place]["content"])
        more = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turns[place]["role"].isin(*roles), more).otherwise(state["spans"])
        return progress(end + length(written[place]["closing"]), spans)

    def progress(reached: Column, spans: Column) -> Column:
        return struct(reached.alias("reached"), spans.alias("spans"))

    start = progress(
        when(begins, len(template.begin)).otherwise(0), array().cast(SPANS_DDL)
    )
    return aggregate(
        sequence(lit(0), size(turns) - 1), start, step, lambda state: state["spans"]
    )
