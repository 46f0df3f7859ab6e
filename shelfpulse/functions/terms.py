"""Portuguese search terms, made with built-in expressions only.

The stemmer is a light one in the manner of Savoy, "Light stemming approaches for the French,
Portuguese, German and Hungarian languages" (SAC 2006): it removes number and gender, nothing more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    translate,
    when,
)

# Articles, prepositions and their contractions.
STOP_WORDS = tuple(
    "a ao as com da das de do dos e em na no o os para por sem um uma".split()
)

# Plural endings and their singular forms. The first that fits applies.
PLURAL_SUFFIXES = {
    "ões": "ão",
    "ães": "ão",
    "ais": "al",
    "éis": "el",
    "óis": "ol",
    "ns": "m",
    "res": "r",
    "zes": "z",
    "s": "",
}

# Accented letters and the plain letters they fold to.
ACCENTED_CHARS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED_CHARS = "aaaaaeeeeiiiiooooouuuucn"


def extract_terms(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """The terms of a text, in order and with repeats. Null text has none.

    'Feijões' and 'feijao' both give 'feija'.
    """
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
    telling = F.filter(
        words, lambda word: ~array_contains(_word_array_literal(stop_words), word)
    )
    folded = transform(
        telling,
        lambda word: translate(_singularize(word), ACCENTED_CHARS, UNACCENTED_CHARS),
    )
    return transform(folded, _strip_final_vowel)


def extract_distinct_terms(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """The distinct terms of a text in code point order, so that word order no longer matters."""
    return sort_array(array_distinct(extract_terms(text, stop_words)))


def _word_array_literal(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _singularize(word: Column) -> Column:
    length = F.length(word)
    choice = when((length <= 3) | ~word.endswith("s"), word)
    for plural, singular in PLURAL_SUFFIXES.items():
        choice = choice.when(
            word.endswith(plural),
            concat(left(word, length - len(plural)), lit(singular)),
        )
    return choice


def _strip_final_vowel(word: Column) -> Column:
    length = F.length(word)
    has_gender = word.endswith("a") | word.endswith("e") | word.endswith("o")
    return when(has_gender & (length > 4), left(word, length - 1)).otherwise(word)
