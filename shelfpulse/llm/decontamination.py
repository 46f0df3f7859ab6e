"""Detect benchmark items in a corpus, even with changed numbers, names or units, using only built-in functions.

Items and documents are tokenized into two variants: literal, and a *template* in which numbers, names and units are
typed placeholders. Each variant is a sequence of *terms*: single tokens, except that in a template a multi-word name
or number, such as "Mary Ann" or "twenty-five", is one term. The n-grams of both variants are hashed and joined. The
n-grams that a document shares with an item at the same offset form an alignment, which counts only if it fills the
item's placeholders consistently.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfpulse.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    materialize_for_join,
    materialize,
    attach_findings,
)
from shelfpulse.operators.joins import lookup_join

# English number words, and units of length, area, volume, mass, time, speed, temperature, percentage and currency.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milliliter millilitre liter litre cup pint quart gallon milligram gram kilogram kilo ounce pound ton tonne
    second minute hour day week month year degree cent dollar euro rupee
""".split()
OTHER_UNITS = """
    mm cm m km inch inches ft foot feet ml l mg g kg oz lb lbs sec min h hr hrs mph kph ° percent % yen $ € £ ¥
""".split()
UNITS = (*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *OTHER_UNITS)

# English words that are capitalised only because they start a sentence, so they are not part of a following name.
SENTENCE_STARTERS = """
    after although an and as assume at because before but by can did do does during each every for from given how if
    in is later next now of on once since so suppose that the then this to today tomorrow was what when where which
    while who why with yesterday
""".split()

NUMERAL_PATTERN = r"\p{N}++(?:[.,]\p{N}++)*+"
CAPITALISED_PATTERN = r"\p{Lu}\p{M}*+\p{Ll}"
LETTER_PATTERN = r"[\p{L}\p{M}]"
TOKEN_PATTERN = rf"\p{{L}}{LETTER_PATTERN}*+|{NUMERAL_PATTERN}|[\p{{Sc}}%°]"

# Scripts that are written without spaces: Thai and Lao, Burmese, Khmer, kana and the Han ideographs. The wide range
# comes first because it rejects most other text in a single check.
UNSPACED_SCRIPT_PATTERN = (
    r"[\x{E00}-\x{FAFF}]"
    r"(?<=[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}])"
)

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"
ALIGNMENT_KEY = [*DOCUMENT_KEY, "item", "literal", "shift"]

CHUNK_TERMS = 512
UNLIMITED_CHUNK_TERMS = 1 << 30
MAX_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds and word lists that decide whether a document leaks a benchmark item.

    An item is leaked if matching n-grams cover at least `min_tokens` of its tokens, or the fraction `min_coverage`.
    N-grams have `window` terms, and a shorter item is a single n-gram. An item with fewer than `shortest_item` tokens
    is too short to identify reliably: its matches are reported but do not count as leaks. A template alignment needs
    `min_fixed` non-placeholder terms. Any capitalised word not in `openers` counts as a name. A space or a hyphen joins
    the words of a name or number. In scripts without spaces every character is a token.

    Text shared by more than `most_sharing` items, such as an instruction, is treated as boilerplate. It is excluded
    from the search and from token counts, unless an item has no rarer n-grams.
    """

    window: int = 8
    min_fixed: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.5
    shortest_item: int = 5
    most_sharing: int = 8
    number_words: Sequence[str] = tuple(NUMBER_WORDS)
    units: Sequence[str] = UNITS
    openers: Sequence[str] = tuple(SENTENCE_STARTERS)

    def template_term(self) -> str:
        """Return a regex that matches one template term: a full name, a full number, or any other token."""
        number_word = _build_word_pattern(self.number_words)
        name_word = f"(?={CAPITALISED_PATTERN})(?!{_build_word_pattern([*self.openers, *self.number_words, *self.units])}){LETTER_PATTERN}++"
        return f"{name_word}(?:[ -]{name_word})*+|(?:{NUMERAL_PATTERN}|{number_word})(?:[ -]{number_word})*+|{TOKEN_PATTERN}"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per document (`doc_id`, `version`) and matching `item_id`.

    Each row has the item's `matched_tokens`, their fraction `coverage`, and whether the match is `reparameterised`,
    meaning it covers tokens that literal n-grams do not. Literal n-grams ignore case, punctuation and spacing.
    Null and empty texts match nothing. Items are deduplicated by text, keeping the lowest id.

    Numbers in an item may be equal by coincidence. A template match in which they differ counts only if it covers the
    whole item, and is flagged `numbers_split`. Matches flagged `too_short` do not count as leaks.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    text = regexp_replace("text", UNSPACED_SCRIPT_PATTERN, " $0 ")
    item_tokens = size(_extract_all_matches(text, TOKEN_PATTERN)).alias("item_tokens")
    terms = _extract_all_matches(text, rule.template_term()).alias("terms")
    items = items.select("item_id", xxhash64("text").alias("item"), item_tokens, terms)
    items = materialize(items.where("item_tokens > 0"), "benchmark-items")
    lengths = items.select(explode(array("item_tokens", size("terms"))).alias("length"))
    short_lengths = lengths.where(col("length") < rule.window).distinct()
    ngram_sizes = sorted(
        {rule.window, *(length for (length,) in short_lengths.collect())}
    )

    item_ngrams = materialize(
        _build_item_ngrams(items, ngram_sizes, rule), "benchmark-windows"
    )
    search_ngrams = item_ngrams.where("NOT common").drop("common")
    distinctive_tokens = materialize(
        _get_distinctive_tokens(items, item_ngrams), "benchmark-tokens"
    )
    item_sizes = items.join(
        distinctive_tokens.where("literal")
        .groupBy("item")
        .agg(count("*").alias("own_tokens")),
        "item",
    )

    doc_chunks = _build_chunk_variants(
        documents.select(*document_key(), terms), DOCUMENT_KEY, rule, CHUNK_TERMS
    )
    doc_ngrams = _build_ngrams(doc_chunks, DOCUMENT_KEY, ngram_sizes).drop(
        "shape", "length"
    )
    ngram_matches = _match_ngrams(
        materialize(_prefilter_ngrams(doc_ngrams, search_ngrams), "possible-hits"),
        search_ngrams,
    )
    aligned_tokens = lookup_join(
        _filter_consistent_alignments(ngram_matches, rule),
        distinctive_tokens,
        ["item", "literal", "covered"],
    )
    covered_tokens = aligned_tokens.groupBy(*DOCUMENT_KEY, "item", "token").agg(
        F.max("literal").alias("literal"), F.max("numbers_agree").alias("numbers_agree")
    )
    matches = covered_tokens.groupBy(*DOCUMENT_KEY, "item").agg(
        count("*").alias("found"),
        count_if("numbers_agree").alias("agreed"),
        count_if("literal").alias("literals"),
    )
    matched_tokens = col("matched_tokens")
    return (
        lookup_join(matches, item_sizes.drop("terms"), ["item"])
        .withColumn("matched_tokens", expr("if(found = own_tokens, found, agreed)"))
        .withColumn("coverage", matched_tokens / col("own_tokens"))
        .where(
            (matched_tokens >= rule.min_tokens) | (col("coverage") >= rule.min_coverage)
        )
        .select(
            *DOCUMENT_KEY,
            "item_id",
            "matched_tokens",
            "coverage",
            (matched_tokens > col("literals")).alias("reparameterised"),
            (matched_tokens > col("agreed")).alias("numbers_split"),
            (col("item_tokens") < rule.shortest_item).alias("too_short"),
        )
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return each input row's `doc_id`, `contaminated` flag, `n_items` leaked and best match (null or 0 if none).

    Matches are ranked by highest coverage, then most tokens, then lowest id. `n_short_items` counts the items that
    match but are too short to be leaks. Duplicate rows are preserved, empty input gives an empty report, and an empty
    benchmark leaves every row clean.
    """
    is_leak = ~col("too_short")
    sort_key = when(
        is_leak,
        struct(-col("coverage"), -col("matched_tokens"), "item_id", "reparameterised"),
    )
    best_match = min_by(
        struct(
            "item_id", "matched_tokens", "coverage", "reparameterised", "numbers_split"
        ),
        sort_key,
    )
    counts = count_if(is_leak).alias("items"), count_if("too_short").alias(
        "short_items"
    )
    findings = (
        find_benchmark_matches(documents, benchmark, rule)
        .groupBy(DOCUMENT_KEY)
        .agg(best_match.alias("best"), *counts)
    )
    return lookup_join(
        documents.select(*document_key()),
        materialize_for_join(findings, "leaks"),
        DOCUMENT_KEY,
        "left",
    ).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.matched_tokens", lit(0)).alias("matched_tokens"),
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
        coalesce("best.numbers_split", lit(False)).alias("numbers_split"),
        coalesce("short_items", lit(0)).alias("n_short_items"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop rows that leak a benchmark item, leaving all columns unchanged. An empty benchmark drops nothing."""
    leaks = find_benchmark_matches(documents, benchmark, rule).where("NOT too_short")
    contaminated_keys = leaks.select(*DOCUMENT_KEY, lit(True).alias("leaks")).distinct()
    return (
        attach_findings(documents, materialize_for_join(contaminated_keys, "leaks"))
        .where("leaks IS NULL")
        .select("document.*")
    )


def _extract_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def _build_word_pattern(words: Sequence[str]) -> str:
    """Build a regex for the given whole words, capitalised or not. Branching on the initial rejects most words early."""
    suffixes_by_initial = {
        re.escape(initial + initial.upper()): "|".join(
            re.escape(word[1:]) for word in group
        )
        for initial, group in groupby(sorted(words), key=itemgetter(0))
    }
    branches = "|".join(
        f"[{initials}](?:{suffixes})"
        for initials, suffixes in suffixes_by_initial.items()
    )
    return (
        f"(?=[{''.join(suffixes_by_initial)}])(?:{branches})(?!{LETTER_PATTERN})"
        if words
        else "(?!)"
    )


def _build_item_ngrams(
    items: DataFrame, ngram_sizes: list[int], rule: ContaminationRule
) -> DataFrame:
    """Build both variants' item n-grams, flagging placeholder-only ones (`only_slots`) and boilerplate (`common`)."""
    ngrams = _build_ngrams(
        _build_chunk_variants(items, ["item"], rule, UNLIMITED_CHUNK_TERMS),
        ["item"],
        ngram_sizes,
    )
    ngrams = ngrams.where(size("terms") == least("length", lit(rule.window))).drop(
        "length"
    )
    ngrams = ngrams.withColumn(
        "only_slots", forall("shape", lambda term: term.isin(NAME, NUMBER, UNIT))
    )
    item_counts = ngrams.groupBy("hash", "literal").agg(
        F.count_distinct("item").alias("sharing")
    )
    min_item_count = F.min(when(~col("only_slots"), col("sharing"))).over(
        Window.partitionBy("item", "literal")
    )
    is_common = ~col("only_slots") & (
        col("sharing") > greatest(min_item_count, lit(rule.most_sharing))
    )
    flagged_ngrams = (
        lookup_join(ngrams, item_counts, ["hash", "literal"])
        .withColumn("common", is_common)
        .drop("sharing")
    )
    return flagged_ngrams.withColumnsRenamed(
        {"place": "item_place", "terms": "item_terms"}
    )


def _get_distinctive_tokens(items: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Return `_map_tokens_to_terms` without boilerplate tokens.

    An item that has no other tokens keeps those covered by a searched n-gram.
    """
    positions = sequence("item_place", col("item_place") + size("item_terms") - 1)
    ngram_positions = item_ngrams.where("literal").select(
        "item", explode(positions).alias("place"), "common"
    )
    token_commonness = ngram_positions.groupBy(
        "item", (col("place") - 1).alias("token")
    ).agg(
        (F.max("common").cast("int") + F.min("common").cast("int")).alias("commonness")
    )
    min_commonness = F.min("commonness").over(Window.partitionBy("item"))
    distinctive_tokens = token_commonness.withColumn("least", min_commonness).where(
        "commonness = least"
    )
    return _map_tokens_to_terms(items).join(
        distinctive_tokens, ["item", "token"], "left_semi"
    )


def _map_tokens_to_terms(items: DataFrame) -> DataFrame:
    """Map each `token` of an item to the position (`covered`) of the term that contains it in each variant."""
    term_positions = transform(
        "terms",
        lambda term, index: array_repeat(
            index + 1, size(_extract_all_matches(term, TOKEN_PATTERN))
        ),
    )
    tokens = items.select(
        "item", posexplode(flatten(term_positions)).alias("token", "term")
    )
    return tokens.selectExpr(
        "item", "token", "stack(2, true, token + 1, false, term) AS (literal, covered)"
    )


def _build_chunk_variants(
    texts: DataFrame, keys: list[str], rule: ContaminationRule, chunk_size: int
) -> DataFrame:
    """Split each text's `terms` into overlapping chunks, so that no later step processes a long text all at once.

    Each chunk gives a `literal` row and a template row, with its offset `origin`, lowercased `all_terms` and
    `all_shapes`. Offsets are counted in template terms. This also works for a document's literal variant, which has
    no placeholders to keep aligned.
    """

    def build_chunk(chunk_index: Column) -> Column:
        offset = chunk_index * chunk_size
        terms = array_join(
            F.slice("terms", offset + 1, chunk_size + rule.window - 1), "\t"
        )
        return struct(
            offset.alias("origin"), replace(terms, lit("-"), lit(" ")).alias("stretch")
        )

    def to_template_term(term: Column, masked_term: Column) -> Column:
        return (
            when(term.isin(*rule.units), UNIT)
            .when(
                (masked_term == NUMBER)
                | substring_index(term, " ", 1).isin(*rule.number_words),
                NUMBER,
            )
            .when((masked_term == NAME) & ~term.isin(*rule.openers), NAME)
            .otherwise(term)
        )

    chunk_indices = sequence(lit(0), floor(size("terms") / chunk_size).cast("int"))
    chunks = texts.select(*keys, inline(transform(chunk_indices, build_chunk)))
    masked_text = regexp_replace(
        regexp_replace("stretch", r"\p{N}[^\t]*", NUMBER),
        rf"{CAPITALISED_PATTERN}[^\t]*",
        NAME,
    )
    tokenized = chunks.withColumn("terms", split(lower("stretch"), "\t"))
    template_terms = zip_with(
        "terms", split(masked_text, "\t"), to_template_term
    ).alias("shapes")
    tokenized = tokenized.select(
        *keys,
        "origin",
        "terms",
        template_terms,
        col("stretch").contains(" ").alias("has_phrase"),
    )

    is_literal = col("literal")
    tokens = split(concat_ws(" ", "terms"), " ")
    return (
        tokenized.withColumn("literal", explode(lit([True, False])))
        .withColumn(
            "all_terms",
            when(is_literal & col("has_phrase"), tokens).otherwise(col("terms")),
        )
        .withColumn(
            "all_shapes", when(is_literal, col("all_terms")).otherwise(col("shapes"))
        )
        .select(*keys, "literal", "origin", "all_terms", "all_shapes")
    )


def _build_ngrams(
    chunks: DataFrame, keys: list[str], ngram_sizes: list[int]
) -> DataFrame:
    """Return one row per n-gram with its position (`place`), `terms`, `shape`, shape `hash` and chunk `length`."""
    num_ngrams = size("all_terms") - col("width") + 1
    chunks_with_width = chunks.withColumn("width", explode(lit(ngram_sizes)))
    ngrams = chunks_with_width.withColumn(
        "start", explode(when(num_ngrams > 0, sequence(lit(1), num_ngrams)))
    ).select(
        *keys,
        "literal",
        size("all_terms").alias("length"),
        (col("origin") + col("start")).alias("place"),
        F.slice("all_terms", "start", "width").alias("terms"),
        F.slice("all_shapes", "start", "width").alias("shape"),
    )
    return ngrams.withColumn("hash", xxhash64("shape"))


def _prefilter_ngrams(doc_ngrams: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Drop nearly all non-matching document n-grams before the shuffle, using a broadcast bitmap of item hashes.

    The bitmap has at most `MAX_BITMAP_WORDS` rows of two integers, regardless of benchmark size.
    """
    word_index = shiftright("hash", 6).bitwiseAND(MAX_BITMAP_WORDS - 1)
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    bitmap = item_ngrams.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return doc_ngrams.join(
        broadcast(bitmap),
        (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def _match_ngrams(doc_ngrams: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Join document n-grams to item n-grams, adding the offset (`shift`) between their positions.

    A placeholder-only n-gram would match everywhere in a table of numbers. It is looked up only at offsets where
    another n-gram matches, since no other alignment has a fixed term.
    """
    anchors = doc_ngrams.join(item_ngrams.where("NOT only_slots"), ["hash", "literal"])
    anchors = anchors.withColumn("shift", col("place") - col("item_place"))
    placeholder_ngrams = (
        anchors.select(ALIGNMENT_KEY)
        .distinct()
        .join(item_ngrams.where("only_slots"), ["item", "literal"])
    )
    placeholder_ngrams = placeholder_ngrams.withColumn(
        "place", col("item_place") + col("shift")
    )
    return anchors.unionByName(
        lookup_join(
            placeholder_ngrams, doc_ngrams, [*DOCUMENT_KEY, "literal", "place", "hash"]
        )
    )


def _filter_consistent_alignments(
    ngram_matches: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per item term `covered` by an alignment with enough fixed terms and consistent placeholders.

    Placeholders are consistent if each name or unit in the item maps to a single value, and distinct names map to
    distinct values. `numbers_agree` indicates whether each number also maps to a single value. The aggregation state
    per alignment is bounded by the length of its item.
    """
    positions = sequence("item_place", col("item_place") + size("terms") - 1).alias(
        "covered"
    )
    term_pairs = inline(arrays_zip(positions, "shape", "item_terms", "terms")).alias(
        "covered", "shape", "old", "new"
    )
    aligned_terms = ngram_matches.select(*ALIGNMENT_KEY, term_pairs)

    def count_distinct(placeholder_types: list[str], *columns: str) -> Column:
        return size(
            collect_set(when(col("shape").isin(placeholder_types), struct(*columns)))
        )

    placeholders = [NAME, NUMBER, UNIT]
    is_single_valued = count_distinct([NAME, UNIT], "old", "new") == count_distinct(
        [NAME, UNIT], "old"
    )
    numbers_agree = (
        count_distinct([NUMBER], "old", "new") == count_distinct([NUMBER], "old")
    ).alias("numbers_agree")
    names_stay_distinct = count_distinct([NAME], "old", "new") == count_distinct(
        [NAME], "new"
    )
    num_fixed_terms = size(
        collect_set(when(~col("shape").isin(placeholders), col("covered")))
    ).alias("fixed")
    alignments = aligned_terms.groupBy(ALIGNMENT_KEY).agg(
        (is_single_valued & names_stay_distinct).alias("consistent"),
        numbers_agree,
        num_fixed_terms,
        collect_set("covered").alias("covered"),
    )
    has_enough_fixed_terms = col("literal") | (col("fixed") >= rule.min_fixed)
    return alignments.where(col("consistent") & has_enough_fixed_terms).withColumn(
        "covered", explode("covered")
    )
