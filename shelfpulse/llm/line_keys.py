"""Join keys that match near-duplicate lines even when their edits flip many fingerprint bits.

Lines are keyed by pairs of their rarest terms, using prefix filtering (Bayardo, Ma and Srikant, WWW 2007). Very short
lines may have no term in common, so they are keyed by their character-deletion variants. Longer lines with an edit in
every word have no term in common either, so they are keyed by the first and last letters of their words.
"""

from __future__ import annotations

from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    getbit,
    greatest,
    inline,
    lit,
    log2,
    overlay,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfpulse.llm.frames import evaluate_once, materialize
from shelfpulse.operators.joins import (
    MAX_BLOOM_CELLS,
    CELLS_PER_PAGE,
    build_bitmap_pages,
)

# A few edits can change every word of a line with few words (e.g. in a script without spaces), so such lines also
# use their character n-grams as terms.
FEW_WORDS_THRESHOLD = 5
NGRAM_LENGTH = 4

# Terms are counted in one-byte hash slots, eight per cell, so the table size is bounded regardless of vocabulary size.
NUM_HASH_SLOTS = 8 * MAX_BLOOM_CELLS

# A term's rank is packed into one integer: rarity in the high bits, and its hash in this many low bits.
HASH_BITS = 57
MAX_RARITY = (1 << 63 - HASH_BITS) - 1

# Columns included with each key, so bucket members don't need to be joined back on `form`.
MEMBER_COLUMNS = ["form", "length", "copies"]


def line_shape_columns(outline_words: int, short_line_length: int) -> list[Column]:
    """Return the shape columns that `extract_line_features` needs, derived from a line's `words` and `length`.

    These are the word `count`, the `outline` (first and last letters of evenly spaced words), and the full text as
    `line` if it is short or has few words.
    """
    word_count = size("words")
    step = greatest(word_count / outline_words, lit(1.0))
    sampled_words = [
        get("words", (step * (n + 0.5)).cast("int")) for n in range(outline_words)
    ]
    outline = concat_ws(
        "", *(substring(word, pos, 1) for word in sampled_words for pos in (1, -1))
    )
    line = when(
        (word_count <= FEW_WORDS_THRESHOLD) | (col("length") <= short_line_length),
        concat_ws(" ", "words"),
    )
    return [word_count.alias("count"), outline.alias("outline"), line.alias("line")]


def extract_line_features(
    lines_df: DataFrame,
    guaranteed_words: int,
    guaranteed_edits: int,
    short_line_length: int,
) -> DataFrame:
    """Extract the features used to build join keys, with one row per `form` and tokenization (words or n-grams).

    `lines_df` must have `form`, `length`, distinct `words` and the shape columns. The output has the rarest `terms` in
    rank order, their `weights`, the word `count`, the `outline`, the number of `copies`, and the text as `line` if it
    has at most `short_line_length` characters.

    Terms are ranked within each row using one global ordering. Two lines therefore both retain their two rarest common
    terms, provided neither has more rarer terms than `guaranteed_words`, or than the number of n-grams that
    `guaranteed_edits` edits can change.
    """
    variants_df = _build_term_variants(lines_df)
    uses_ngrams = col("by_grams")
    max_terms = when(uses_ngrams, guaranteed_edits * NGRAM_LENGTH + 2).otherwise(
        guaranteed_words + 2
    )
    # `terms` and `rarities` are each referenced once, so Spark collapses these projections and does not copy the
    # rarity table into each row.
    scored_df = variants_df.withColumn("rarities", _compute_rarity_scores(variants_df))
    ranked_df = scored_df.withColumn(
        "rarest", _select_rarest_terms(col("terms"), col("rarities"), max_terms)
    )

    terms = col("rarest.term").alias("terms")
    weights = col("rarest.weight").alias("weights")
    line = when(
        ~uses_ngrams & col("length").between(1, short_line_length), col("line")
    ).alias("line")
    features_df = ranked_df.select(
        "form", "length", terms, weights, "count", "outline", line
    )
    # Materialize first: grouping in the same query would make Spark re-serialize the rarity table for each step.
    return (
        materialize(features_df, "ranked-lines")
        .groupBy(features_df.columns)
        .agg(count("*").alias("copies"))
    )


def build_rare_term_keys(
    traits: DataFrame,
    guaranteed_words: int,
    guaranteed_edits: int,
    max_changed_ratio: float,
) -> DataFrame:
    """Build join keys from pairs of the rarest terms of each `form` in the `extract_line_features` output.

    If a pair skips several rarer words, they may cover at most `max_changed_ratio` of the line. Otherwise a language's
    most common words would put all of its short lines in the same bucket.
    """
    ranks = range(max(guaranteed_words, guaranteed_edits * NGRAM_LENGTH) + 2)
    prefix_sums = array(*accumulate((get("weights", n) for n in ranks), initial=lit(0)))
    index_pairs = array(
        *(
            struct(lit(a).alias("first"), lit(b).alias("second"))
            for a, b in combinations(ranks, 2)
        )
    )
    pairs_df = (
        traits.withColumn("before", prefix_sums)
        .select("*", inline(index_pairs))
        .where("second < size(terms)")
    )
    within_ratio = (
        expr("before[second] - get(weights, first)")
        <= max_changed_ratio * col("length") + 1e-9
    )
    valid_pairs_df = pairs_df.where((col("second") <= 2) | within_ratio)
    return valid_pairs_df.selectExpr(
        *MEMBER_COLUMNS, "xxhash64(get(terms, first), get(terms, second)) AS key"
    )


def outline_keys(traits: DataFrame, outline_words: int) -> DataFrame:
    """Build join keys for each `form` from its word count and the first or last letter of evenly spaced words.

    `traits` is the output of `extract_line_features`. A single edit preserves the first or last letter of any word with
    two or more letters, and `reed_muller_masks` selects the combinations to try. Lines with at most
    `FEW_WORDS_THRESHOLD` words have too few such letters for a selective key and are matched on n-grams instead.
    """
    boundary_chars = array(
        *(F.ascii(substring("outline", n + 1, 1)) for n in range(2 * outline_words))
    )
    masks = explode(lit(reed_muller_masks(outline_words)))
    exploded_df = (
        traits.where(col("count") > FEW_WORDS_THRESHOLD)
        .withColumn("ends", boundary_chars)
        .withColumn("choice", masks)
    )
    letters = (
        col("ends")[getbit("choice", lit(n)) + 2 * n] for n in range(outline_words)
    )
    return exploded_df.select(
        *MEMBER_COLUMNS, xxhash64("count", "choice", *letters).alias("key")
    )


def reed_muller_masks(num_words: int) -> list[int]:
    """Return first-order Reed-Muller codewords as bitmasks that select each word's first (0) or last (1) letter.

    The masks cover all first letters, all last letters, and every combination for any three words.
    """
    width = 1 << (num_words - 1).bit_length()
    return sorted(
        {
            sum((code & (width | n)).bit_count() % 2 << n for n in range(num_words))
            for code in range(2 * width)
        }
    )


def build_deletion_keys(traits: DataFrame, max_deletions: Column) -> DataFrame:
    """Build a join key for every variant of a form's `line` with up to `max_deletions` characters deleted.

    `traits` is the output of `extract_line_features`. Two lines within their allowed edit distance always share a key:
    the subsequence of unedited characters.
    """

    def delete_each_char(line: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(line) + 1),
            lambda pos: overlay(line, lit(""), pos, 1),
        )

    def expand_variants(variants: Column, _: Column) -> Column:
        return array_distinct(flatten(transform(variants, delete_each_char)))

    variants = aggregate(
        array_repeat(lit(0), max_deletions), array("line"), expand_variants
    )
    variants_df = traits.where("line IS NOT NULL").select(
        *MEMBER_COLUMNS, explode(variants).alias("rest")
    )
    return variants_df.select(*MEMBER_COLUMNS, xxhash64("rest").alias("key"))


def _build_term_variants(lines_df: DataFrame) -> DataFrame:
    """Use each line's distinct words as `terms`, adding a row of n-grams (`by_grams`) for lines with few words."""
    ngram_flags = when(
        col("count") <= FEW_WORDS_THRESHOLD, lit([False, True])
    ).otherwise(lit([False]))
    ngrams = regexp_extract_all("line", lit(f"(?=(.{{{NGRAM_LENGTH}}}))"), 1)
    terms = when(col("by_grams"), array_distinct(ngrams)).otherwise(col("words"))
    return lines_df.withColumn("by_grams", explode_outer(ngram_flags)).withColumn(
        "terms", terms
    )


def _hash_term(term: Column) -> Column:
    return xxhash64(term, "by_grams")


def _get_hash_slot(term: Column) -> Column:
    return _hash_term(term).bitwiseAND(NUM_HASH_SLOTS - 1)


def _compute_rarity_scores(variants_df: DataFrame) -> Column:
    """Return an array of rarity by hash slot: `MAX_RARITY` minus log2 of its count, or 0 unless several forms use it.

    Colliding terms are counted together, which can only overestimate their frequency.
    """
    terms_df = variants_df.select(
        "form", "by_grams", explode_outer("terms").alias("term")
    ).where("term IS NOT NULL")
    grouped_by_slot = terms_df.groupBy(_get_hash_slot(col("term")).alias("slot"))
    counts_df = grouped_by_slot.agg(
        count("*").alias("times"), (F.min("form") < F.max("form")).alias("shared")
    )
    rarity = MAX_RARITY - floor(log2("times"))
    shifted_rarity = call_function(
        "shiftleft", rarity, (col("slot").bitwiseAND(7) * 8).cast("int")
    )
    used_pages_df = materialize(
        build_bitmap_pages(
            counts_df.where("shared"), shiftright("slot", 3), shifted_rarity
        ),
        "term-counters",
    )

    def unpack_cell(cell: Column) -> Column:
        return array(
            *(shiftright(cell, 8 * n).bitwiseAND(0xFF).cast("byte") for n in range(8))
        )

    used_pages_df = used_pages_df.select(
        "_page", flatten(transform("_cells", unpack_cell)).alias("slots")
    )
    all_pages_df = (
        variants_df.sparkSession.range(MAX_BLOOM_CELLS // CELLS_PER_PAGE)
        .toDF("_page")
        .join(used_pages_df, "_page", "left")
    )
    filled_slots = coalesce(
        "slots", array_repeat(lit(0).cast("byte"), 8 * CELLS_PER_PAGE)
    ).alias("slots")
    return all_pages_df.agg(
        flatten(sort_array(collect_list(struct("_page", filled_slots)))["slots"])
    ).scalar()


def _select_rarest_terms(terms: Column, rarities: Column, max_terms: Column) -> Column:
    """Return up to `max_terms` shared terms, rarest first.

    Each is a struct of `term` (its rank) and `weight` (the word's length, or 0 for an n-gram).
    """

    def rank_terms(terms: Column, rarities: Column) -> Column:
        def compute_rank(term_hash: Column) -> Column:
            return rarities[term_hash.bitwiseAND(NUM_HASH_SLOTS - 1)] * (
                1 << HASH_BITS
            ) - shiftright(term_hash, 64 - HASH_BITS)

        def select_top_terms(ranks: Column) -> Column:
            def to_weighted_term(term: Column) -> Column:
                length = F.length(
                    element_at(terms, array_position(ranks, term).cast("int"))
                )
                return struct(
                    term.alias("term"),
                    when(col("by_grams"), 0).otherwise(length).alias("weight"),
                )

            top_ranks = F.slice(sort_array(ranks, asc=False), 1, max_terms)
            return transform(
                F.filter(top_ranks, lambda term: term > 1 << HASH_BITS - 1),
                to_weighted_term,
            )

        return evaluate_once(
            select_top_terms, transform(transform(terms, _hash_term), compute_rank)
        )

    return evaluate_once(rank_terms, terms, rarities)
