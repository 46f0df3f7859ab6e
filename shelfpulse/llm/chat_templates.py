"""The grammar of formatted conversations, with column expressions to render and parse it.

    conversation = begin turn*
    turn         = opening content closing  |  prefix name separator content suffix

Content and names contain no *control strings*, so parsing is unambiguous. Any character can be written as a character
reference: `&`, its decimal code point and `;`. Escaping applies this to the first character of a control string. The
string then no longer appears in the text, so a tokenizer cannot mistake it for a special token either.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from shelfpulse.llm.frames import evaluate_once

ESCAPE_CHAR = "&"

# Escape levels: nothing, control strings only, or every character that could start a control string or an escape.
VERBATIM, CONTROLS, INITIALS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a chat format.

    `marks` maps roles to their opening and closing delimiters; at most one opening may be empty. Any other role is
    rendered by name using the three strings in `named`: a prefix before the name, a separator between name and content,
    and a suffix after the content. The control strings are all delimiters except the separator, plus the `reserved`
    strings, with trailing whitespace stripped.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]
    reserved: Sequence[str] = ()

    def __post_init__(self) -> None:
        openings, closings = (
            [pair[index] for pair in self.marks.values()] for index in (0, 1)
        )
        if not all([*closings, *self.named]) or len(set(openings)) < len(openings):
            raise ValueError(
                "closings and the marks of named turns must not be empty, and openings must differ"
            )
        if any(delimiter[0].isspace() for delimiter in self._outer_marks()):
            raise ValueError("a mark must not begin with white space")
        if any(
            control[0] in f"{ESCAPE_CHAR}0123456789;"
            for control in self._controls(in_name=True)
        ):
            raise ValueError(
                "a control string must not begin with a character of the escapes"
            )

    def write_turn(self, turn: Column, level: Column) -> Column:
        """Render a turn's `role` and `text` as a struct of `opening`, `content` and `closing`, escaped at `level`."""
        prefix, separator, suffix = self.named
        name = _escape_text(turn["role"], level, self._controls(in_name=True))
        opening = concat(lit(prefix), name, lit(separator))
        closing = lit(suffix)
        for role, delimiters in self.marks.items():
            opening = when(turn["role"] == role, delimiters[0]).otherwise(opening)
            closing = when(turn["role"] == role, delimiters[1]).otherwise(closing)
        content = _escape_text(turn["text"], level, self._controls())
        return struct(
            opening.alias("opening"), content.alias("content"), closing.alias("closing")
        )

    def parse(self, formatted: Column, is_first_part: Column | bool = True) -> Column:
        """Return the `role` and unescaped `text` of each turn, or null unless the entire text matches the grammar.

        Set `is_first_part` to false for a text that continues a conversation and so has no `begin` delimiter.
        """
        body = when(
            formatted.startswith(self.begin),
            substr(formatted, lit(len(self.begin) + 1)),
        )

        def parse_body(body: Column) -> Column:
            def parse_if_fully_matched(matches: Column) -> Column:
                matched_bytes = aggregate(
                    matches, lit(0), lambda acc, match: acc + octet_length(match)
                )
                return when(
                    matched_bytes == octet_length(body),
                    transform(matches, self._read_turn),
                )

            return evaluate_once(
                parse_if_fully_matched,
                regexp_extract_all(body, lit(self._turn_pattern()), 0),
            )

        return evaluate_once(
            parse_body, when(lit(is_first_part), body).otherwise(formatted)
        )

    def unescape(self, content: Column) -> Column:
        """Decode the character references in a turn's content, such as a span of the loss mask."""
        escapable_chars = [*_get_first_chars(self._controls(in_name=True)), ESCAPE_CHAR]
        return _replace_all(
            content, ((_to_char_reference(char), char) for char in escapable_chars)
        )

    def _outer_marks(self) -> list[str]:
        delimiters = [
            self.begin,
            *(delimiter for pair in self.marks.values() for delimiter in pair),
            *self.named[::2],
            *self.reserved,
        ]
        return [delimiter for delimiter in delimiters if delimiter]

    def _controls(self, in_name: bool = False) -> list[str]:
        return sorted(
            {
                *(delimiter.rstrip() for delimiter in self._outer_marks()),
                *([self.named[1]] if in_name else []),
            }
        )

    def _turn_pattern(self) -> str:
        """Build a regex for one turn, anchored at the previous match's end. Possessive quantifiers keep it linear."""
        content, (prefix, separator, suffix) = _control_free_pattern(
            self._controls()
        ), map(_escape_regex, self.named)
        alternatives = [
            _escape_regex(opening) + content + _escape_regex(closing)
            for opening, closing in self.marks.values()
        ]
        alternatives.append(
            prefix
            + _control_free_pattern(self._controls(in_name=True))
            + separator
            + content
            + suffix
        )
        return rf"\G(?:{'|'.join(alternatives)})"

    def _read_turn(self, raw_turn: Column) -> Column:
        def parse_turn(role: Column, opening_length: Column, closing: str) -> Column:
            content = substr(
                raw_turn,
                opening_length + 1,
                length(raw_turn) - opening_length - len(closing),
            )
            return struct(role.alias("role"), self.unescape(content).alias("text"))

        def parse_named_turn(name: Column) -> Column:
            return parse_turn(
                self.unescape(name), length(name) + len(prefix + separator), suffix
            )

        prefix, separator, suffix = self.named
        name = substring_index(substr(raw_turn, lit(len(prefix) + 1)), separator, 1)
        turn_by_opening = {prefix: evaluate_once(parse_named_turn, name)}
        for role, (opening, closing) in self.marks.items():
            turn_by_opening[opening] = parse_turn(lit(role), lit(len(opening)), closing)
        openings_longest_first = sorted(turn_by_opening, key=len, reverse=True)
        return coalesce(
            *(
                when(raw_turn.startswith(opening), turn_by_opening[opening])
                for opening in openings_longest_first
            )
        )


# Two widely used formats: Mistral's bracketed instruction tags and ChatML.
MISTRAL_TEMPLATE = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    named=("[ROLE]", "[TEXT]", "[/ROLE]"),
    reserved=("<unk>", "[TEXT]"),
)
CHATML_TEMPLATE = ChatTemplate(
    begin="",
    marks={},
    named=("<|im_start|>", "\n", "<|im_end|>\n"),
    reserved=("<|endoftext|>",),
)


def _escape_text(text: Column, level: Column, controls: Sequence[str]) -> Column:
    controls_escaped = _replace_all(
        text,
        (
            (control, _to_char_reference(control[0]) + control[1:])
            for control in controls
        ),
    )
    first_chars_escaped = _replace_all(
        text,
        (
            (char, _to_char_reference(char))
            for char in [ESCAPE_CHAR, *_get_first_chars(controls)]
        ),
    )
    return (
        when(level == VERBATIM, text)
        .when(level == CONTROLS, controls_escaped)
        .otherwise(first_chars_escaped)
    )


def _get_first_chars(controls: Sequence[str]) -> list[str]:
    return sorted({control[0] for control in controls})


def _to_char_reference(char: str) -> str:
    return f"{ESCAPE_CHAR}{ord(char)};"


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)


def _control_free_pattern(controls: Sequence[str]) -> str:
    """Build a regex that matches up to the next control string or the end of the text."""
    first_chars = _escape_regex("".join(_get_first_chars(controls)))
    return f"(?:[^{first_chars}]++|(?!{'|'.join(map(_escape_regex, controls))})[{first_chars}])*+"
