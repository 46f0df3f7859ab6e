"""Corpus-wide exact and near-duplicate line removal, using only built-in Spark functions.

Lines are normalised to their lower-cased words, and each distinct normalised line is called a *form*. Every form gets a
64-bit SimHash, split into blocks (Manku, Jain and Das Sarma, WWW 2007). Forms that match in enough blocks, or share a
blocking key from `line_keys`, are compared by edit distance. Only the first occurrence in each connected component of
similar forms is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count, pairwise
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    levenshtein,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfpulse.llm.frames import (
    DOCUMENT_KEY,
    evaluate_once,
    document_key,
    materialize_for_join,
    apply_join_hint,
    materialize,
    materialize_job,
    materialize_job_results,
    attach_findings,
)
from shelfpulse.llm.line_keys import (
    FEW_WORDS_THRESHOLD,
    build_deletion_keys,
    line_shape_columns,
    extract_line_features,
    outline_keys,
    build_rare_term_keys,
)
from shelfpulse.operators.identity import connected_components, merge_components
from shelfpulse.operators.joins import lookup_join, salted_join, split_by_bloom_filter

# Letters and digits with their combining marks. Java's regex engine tests a single property much faster than a union
# of several, and repeats it much faster with a greedy quantifier than with a possessive one.
WORD_PATTERN = r"\p{javaLetterOrDigit}+(?:\p{M}+\p{javaLetterOrDigit}*)*+"
LINE_KEY = [*DOCUMENT_KEY, "line_no"]
MAX_SHORT_WORD_LENGTH = 6

# Votes for several fingerprint bits are summed in parallel lanes of one long: first for a few words in eight 8-bit
# lanes, which their weights cannot overflow, and then for the whole line in two 32-bit lanes. With twice as many words
# per row, Spark would generate a method too large for the JVM to compile.
WORDS_PER_ROW = 4
MAX_WORD_WEIGHT = 15
EIGHT_LANE_MASK = 0x0101010101010101
TWO_LANE_MASK = 0x0000000100000001
MAJORITY_BIT = 30

LOOKAHEAD_WORDS = 128
FAR_LOOKAHEAD_INTERVAL = 16
# Up to this many characters, the exact edit distance is cheaper to compute than an upper bound.
MIN_WALK_LENGTH = 80

# Oversized buckets get another pivot pass as long as each pass leaves at most this fraction of the pending comparisons.
PASS_PROGRESS_THRESHOLD = 0.75
FORMS_PER_SALT = 256


@dataclass(frozen=True)
class LineMatchingConfig:
    """Line matching settings. Two lines match if any of four rules makes them candidates and they are similar enough.

    SimHash: their fingerprints match in all but `certain_bits` of the `blocks` and differ in at most `most_bits` bits.
    By the pigeonhole principle this covers all lines within Hamming distance `certain_bits`. More `blocks` give more
    and longer join keys: 5 give ten keys of 26 bits, and 6 give twenty of 32. A key should have as many bits as the
    line count does.

    Rare terms: they share two of their rarest words. Given two words in common, this is guaranteed if each line has one
    word that the other lacks, or up to `certain_words` with no more characters than twice its allowed edits. Beyond
    that it is likely, unless the edits affect most words. Lines with few words are also keyed on two of their rarest
    character n-grams; given two in common, a shared key is guaranteed within `certain_edits`.

    Outline: they have the same word count, six or more, and `outline_words` evenly spaced words match in their first or
    last letter. This is guaranteed if all match at the same end, or all but three at both ends, and likely with one edit
    anywhere in every word. Each such word adds about four bits to a key, which should have as many as the line count.

    Short lines: neither has more than `short_line` characters, in which case no similar pair is missed.

    Edit similarity is 1 minus the Levenshtein distance divided by the longer length. `crowd_size` does not affect results.
    """

    min_similarity: float = 0.8
    certain_bits: int = 3
    most_bits: int = 12
    blocks: int = 5
    crowd_size: int = 16
    certain_words: int = 4
    certain_edits: int = 2
    short_line: int = 14
    outline_words: int = 8

    def key_masks(self) -> list[int]:
        boundaries = [64 * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
        masks = map(sum, combinations(block_masks, self.blocks - self.certain_bits))
        return [mask - (mask >> 63 << 64) for mask in masks]

    def allowed_edits(self, length: Column, other_length: Column) -> Column:
        return floor(
            greatest(length, other_length) * (1 - self.min_similarity) + 1e-9
        ).cast("int")


def remove_duplicate_lines(
    documents: DataFrame, matching: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Return every row with the lines from `find_duplicate_lines` removed from `text` and counted in `lines_removed`.

    An existing `lines_removed` column is replaced, and all other columns are unchanged. A null text stays null, a text
    that loses all its lines becomes empty, and empty input gives empty output. Lines may have any length, but verifying
    a candidate pair that differs in most of its words takes time quadratic in that length.
    """
    document_with_count = col("document").withField(
        "lines_removed", col("lines_removed")
    )
    return (
        _strip_duplicate_lines(documents, matching)
        .select(document_with_count.alias("document"))
        .select("document.*")
    )


def drop_duplicate_lines(
    documents: DataFrame, matching: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Like `remove_duplicate_lines`, but add no column and drop the rows that deduplication reduces to whitespace."""
    has_content = col("document.text").rlike(r"\S")
    return (
        _strip_duplicate_lines(documents, matching)
        .where((col("lines_removed") == 0) | has_content)
        .select("document.*")
    )


def find_duplicate_lines(
    documents: DataFrame, matching: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Return `doc_id`, `version` and zero-based `line_no` of each line to remove, with the retained line's key in `keeper`.

    Each cluster retains the line with the lowest document id (nulls first), then the lowest line number. Lines are split
    on line feeds; those without a letter or digit are never removed. Rows with the same id and text count as one document.
    """
    lines, features = _materialize_line_features(documents, matching)
    first_occurrence = F.min(struct(*LINE_KEY)).alias("first")
    forms = materialize(
        lines.groupBy("form", "fingerprint", "length").agg(
            first_occurrence, F.count("*").alias("copies")
        ),
        "forms",
    )
    components = _cluster_similar_lines(
        documents, forms, features, matching
    ).withColumnRenamed("node", "form")

    linked_forms = components.selectExpr(
        "explode(array(form, lower)) AS form", "lower"
    ).distinct()
    members = forms.join(
        materialize_for_join(linked_forms, "linked-forms"), "form", "left"
    ).where("copies > 1 OR lower IS NOT NULL")
    members = members.select("form", "first", coalesce("lower", "form").alias("group"))
    canonical_lines = lookup_join(
        members, members.groupBy("group").agg(F.min("first").alias("keeper")), ["group"]
    )
    clustered_lines = _prefiltered_join(
        lines,
        materialize(canonical_lines.select("form", "keeper"), "line-keepers"),
        "form",
    )
    return clustered_lines.where(~struct(*LINE_KEY).eqNullSafe(col("keeper"))).select(
        *LINE_KEY, "keeper"
    )


def fingerprint_lines(documents: DataFrame) -> DataFrame:
    """Return the line key, `form` (a hash), normalised `length` and `fingerprint` of every line that contains a word."""
    return _compute_simhash(
        _tokenize_lines(documents).withColumn("words", array_distinct("words"))
    )


def _materialize_line_features(
    documents: DataFrame, matching: LineMatchingConfig
) -> list[DataFrame]:
    """Materialize the results of `fingerprint_lines` and `extract_line_features`, tokenizing the texts only once."""

    def build_feature_tables() -> Iterator[DataFrame]:
        # A single string is much cheaper to write than an array of strings.
        distinct_words = concat_ws(" ", array_distinct("words")).alias("words")
        shape_columns = line_shape_columns(matching.outline_words, matching.short_line)
        tokenized = materialize(
            _tokenize_lines(documents).select(
                *LINE_KEY, "form", "length", *shape_columns, distinct_words
            ),
            "worded-lines",
        )
        tokenized = tokenized.where("length > 0").withColumn(
            "words", split("words", " ")
        )
        yield _compute_simhash(tokenized)
        yield extract_line_features(
            tokenized,
            matching.certain_words,
            matching.certain_edits,
            matching.short_line,
        )

    return materialize_job_results(
        documents.sparkSession, build_feature_tables, "lines", "line-traits"
    )


def _tokenize_lines(documents: DataFrame) -> DataFrame:
    keyed = documents.select(*document_key(), "text")
    lines = keyed.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.select(*LINE_KEY, _extract_words(col("line")).alias("words"))
    return tokenized.withColumns(
        {"form": xxhash64("words"), "length": F.length(concat_ws(" ", "words"))}
    )


def _compute_simhash(tokenized: DataFrame) -> DataFrame:
    """Return the line key, `form`, `length` and `fingerprint` of each row with any `words`, which must be distinct.

    Each word votes for the bits of its hash, weighted by its length (capped at 15), roughly the edit cost of changing it.
    Short words are hashed together with the next word, since on their own they would make all long lines in a language
    look similar. Repeated words get no vote, or a much-repeated phrase would give dissimilar lines the same fingerprint.
    """
    line_columns = [*LINE_KEY, "form", "length"]
    chunk_starts = sequence(
        lit(0), greatest(size("words") - 1, lit(0)), lit(WORDS_PER_ROW)
    )
    words = [col(f"word_{n}") for n in range(WORDS_PER_ROW + 1)]
    word_chunks = tokenized.withColumn(
        "start", explode_outer(chunk_starts)
    ).withColumns(
        {
            f"word_{n}": coalesce(get("words", col("start") + n), lit(""))
            for n in range(len(words))
        }
    )
    vote_columns = {}
    for n, (word, next_word) in enumerate(pairwise(words)):
        vote_columns[f"bits_{n}"] = xxhash64(
            word, when(F.length(word) <= MAX_SHORT_WORD_LENGTH, next_word)
        )
        vote_columns[f"weight_{n}"] = least(F.length(word), lit(MAX_WORD_WEIGHT)).cast(
            "long"
        )

    def sum_chunk_votes(shift: int) -> Column:
        votes = (
            _extract_lanes(col(f"bits_{n}"), shift, EIGHT_LANE_MASK)
            * col(f"weight_{n}")
            for n in range(WORDS_PER_ROW)
        )
        return reduce(add, votes).alias(f"bytes_{shift}")

    def sum_line_votes(bit: int) -> Column:
        return F.sum(
            _extract_lanes(col(f"bytes_{bit % 8}"), bit // 8 * 8, 0xFF * TWO_LANE_MASK)
        ).alias(f"votes_{bit}")

    weight = reduce(add, (col(f"weight_{n}") for n in range(WORDS_PER_ROW))).alias(
        "weight"
    )
    packed_votes = word_chunks.withColumns(vote_columns).select(
        *line_columns, weight, *map(sum_chunk_votes, range(8))
    )
    vote_totals = packed_votes.groupBy(line_columns).agg(
        F.sum("weight").alias("weight"), *map(sum_line_votes, range(32))
    )

    # Adding this bias makes a lane carry into MAJORITY_BIT if and only if it holds more than half of the votes.
    bias = ((1 << MAJORITY_BIT) - 1 - shiftright("weight", 1)) * TWO_LANE_MASK
    majority_bits = (
        shiftleft(
            _extract_lanes(col(f"votes_{bit}") + bias, MAJORITY_BIT, TWO_LANE_MASK), bit
        )
        for bit in range(32)
    )
    fingerprint = reduce(
        lambda left, right: left.bitwiseOR(right), majority_bits
    ).alias("fingerprint")
    return vote_totals.where("weight > 0").select(*line_columns, fingerprint)


def _extract_words(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(WORD_PATTERN), 0)


def _extract_lanes(bits: Column, shift: int, mask: int) -> Column:
    return shiftright(bits, shift).bitwiseAND(mask)


def _strip_duplicate_lines(
    documents: DataFrame, matching: LineMatchingConfig
) -> DataFrame:
    def find_removals() -> DataFrame:
        return (
            find_duplicate_lines(documents, matching)
            .groupBy(DOCUMENT_KEY)
            .agg(collect_list("line_no").alias("gone"))
        )

    annotated = attach_findings(
        documents,
        apply_join_hint(
            materialize_job(documents.sparkSession, find_removals, "line-removals")
        ),
    )
    text = col("document.text")

    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "gone")
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = evaluate_once(join_retained_lines, split(text, "\n"))
    return annotated.select(
        col("document")
        .withField("text", when(isnull("gone"), text).otherwise(deduplicated_text))
        .alias("document"),
        coalesce(array_size("gone"), lit(0)).alias("lines_removed"),
    )


def _cluster_similar_lines(
    documents: DataFrame,
    forms: DataFrame,
    features: DataFrame,
    matching: LineMatchingConfig,
) -> DataFrame:
    """Return an edge from each linked form to the lowest form in its connected component.

    Only buckets of at most `crowd_size` forms are self-joined. In a larger bucket, each form is first compared with
    the most frequent one (the pivot), which connects a large cluster of variants in linear time.
    """
    buckets = materialize_job(
        documents.sparkSession,
        lambda: _build_candidate_buckets(forms, features, matching),
        "line-buckets",
    )
    small_buckets, oversized_buckets = (
        buckets.where(f"size {comparator} {matching.crowd_size}")
        for comparator in ("<=", ">")
    )
    most_frequent = F.max(struct("copies", "form", "fingerprint", "length")).alias(
        "pivot"
    )
    pivots = (
        oversized_buckets.groupBy("key").agg(most_frequent).select("key", "pivot.*")
    )
    pairs = small_buckets.join(_add_other_prefix(small_buckets), "key").where(
        "form > other_form"
    )
    pairs = materialize(
        _filter_candidate_pairs(
            pairs.unionByName(
                lookup_join(oversized_buckets, _add_other_prefix(pivots), ["key"])
            ),
            matching,
        ),
        "line-pairs",
    )

    candidate_forms = pairs.selectExpr("explode(array(node, lower)) AS form").union(
        oversized_buckets.select("form")
    )
    texts = materialize(
        _fetch_normalised_lines(
            documents, forms.join(candidate_forms.distinct(), "form")
        ),
        "line-texts",
    )
    components = connected_components(_verified(pairs, texts, matching))
    return (
        components
        if oversized_buckets.isEmpty()
        else _resolve_oversized_buckets(oversized_buckets, components, texts, matching)
    )


def _resolve_oversized_buckets(
    oversized_buckets: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    matching: LineMatchingConfig,
) -> DataFrame:
    """Merge `components` along all remaining matches within the oversized buckets.

    An outlier (`stray`) is a form outside its bucket's largest component; a bucket with no outliers is resolved. Each
    pass compares the outliers with a few more pivots and merges components, until passes stop making enough progress.
    Each remaining outlier is then compared with all forms in other components that the triangle inequality does not
    rule out, so no match is lost.
    """
    previous_comparisons = None
    for seed in count():
        members = materialize(
            _get_unresolved_members(oversized_buckets, components, matching),
            "crowd-members",
        )
        member_count, comparisons = members.agg(
            F.count("*"), F.sum(when(col("stray"), col("size")))
        ).first()
        if not member_count:
            return components
        if comparisons <= member_count or (
            previous_comparisons
            and comparisons > PASS_PROGRESS_THRESHOLD * previous_comparisons
        ):
            remaining_pairs = _filter_candidate_pairs(
                _within_reach(members, texts, matching), matching
            )
            return merge_components(
                components, _verified(remaining_pairs, texts, matching)
            )
        edges = _verified(
            _filter_candidate_pairs(_with_pivots(members, seed), matching),
            texts,
            matching,
        )
        components = merge_components(components, edges)
        oversized_buckets = members.select(oversized_buckets.columns)
        previous_comparisons = comparisons


def _build_candidate_buckets(
    forms: DataFrame, features: DataFrame, matching: LineMatchingConfig
) -> DataFrame:
    """Return one row per form and blocking key that it shares with another form, with the bucket's `size`.

    For keys from `line_keys`, `fingerprint` is null and is not used for filtering. Each key type is counted separately,
    so that only one is on disk at a time.
    """
    max_words = matching.certain_words
    max_edits = matching.certain_edits
    changed_fraction = 2 * (1 - matching.min_similarity)
    keyed_by_terms = build_rare_term_keys(
        features, max_words, max_edits, changed_fraction
    ).union(
        build_deletion_keys(
            features, matching.allowed_edits(col("length"), col("length"))
        )
    )
    keyed_by_outline = outline_keys(features, matching.outline_words)
    members, bucket_sizes = zip(
        _find_shared_blocks(forms, matching),
        _find_shared_keys(keyed_by_terms),
        _find_shared_keys(keyed_by_outline),
    )
    return _union_all(members).join(_union_all(bucket_sizes), "key")


def _find_shared_blocks(
    forms: DataFrame, matching: LineMatchingConfig
) -> tuple[DataFrame, DataFrame]:
    """Like `_find_shared_keys`, for the keys derived from fingerprint blocks.

    Most shared keys are random collisions between two forms. The min and max aggregates capture both fingerprints, so
    pairs with a large Hamming distance are pruned early.
    """
    keys = [
        col("fingerprint").bitwiseAND(mask).bitwiseXOR(xxhash64(lit(mask)))
        for mask in matching.key_masks()
    ]
    keyed = forms.drop("first").withColumn("key", explode(array(*keys)))
    fingerprint_bounds = F.min("fingerprint").alias("low"), F.max("fingerprint").alias(
        "high"
    )
    may_match = (col("size") > 2) | (
        expr("bit_count(low ^ high)") <= matching.most_bits
    )
    shared_keys = (
        keyed.groupBy("key")
        .agg(F.count("*").alias("size"), *fingerprint_bounds)
        .where("size > 1")
        .where(may_match)
    )
    shared_keys = materialize(shared_keys.select("key", "size"), "shared-keys")
    return split_by_bloom_filter(keyed, shared_keys, ["key"]).possible, shared_keys


def _find_shared_keys(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose `key` may be shared (per a Bloom filter) and the `size` of each bucket with multiple rows."""
    shared_keys = materialize(
        keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"),
        "shared-text-keys",
    )
    return split_by_bloom_filter(keyed, shared_keys, ["key"]).possible, shared_keys


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _prefiltered_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join with a materialized table that few rows match, applying a Bloom filter before the shuffle."""
    return split_by_bloom_filter(rows, lookup, [key]).possible.join(lookup, key)


def _add_other_prefix(members: DataFrame) -> DataFrame:
    present_columns = [
        name
        for name in ("form", "fingerprint", "length", "group")
        if name in members.columns
    ]
    return members.select(
        "key", *(col(name).alias(f"other_{name}") for name in present_columns)
    )


def _filter_candidate_pairs(
    pairs: DataFrame, matching: LineMatchingConfig
) -> DataFrame:
    """Return the distinct pairs that pass the Hamming distance and length filters."""
    length = col("length")
    other_length = col("other_length")
    passes_hamming_filter = (
        bit_count(col("fingerprint").bitwiseXOR(col("other_fingerprint")))
        <= matching.most_bits
    )
    passes_hamming_filter |= isnull("fingerprint")
    is_candidate = passes_hamming_filter & (
        F.abs(length - other_length) <= matching.allowed_edits(length, other_length)
    )
    edge_columns = greatest("form", "other_form").alias("node"), least(
        "form", "other_form"
    ).alias("lower")
    return (
        pairs.where(is_candidate & (col("form") != col("other_form")))
        .select(*edge_columns)
        .distinct()
    )


def _get_unresolved_members(
    oversized_buckets: DataFrame, components: DataFrame, matching: LineMatchingConfig
) -> DataFrame:
    """Return the forms in buckets that span several components, with their component (`group`) and outlier flag (`stray`).

    `crowd` is the component id if the component is large (more than `crowd_size` forms in the bucket), otherwise null.
    """
    members = oversized_buckets.join(
        components.withColumnRenamed("node", "form"), "form", "left"
    )
    members = members.withColumn("group", coalesce("lower", "form")).drop("lower")
    component_sizes = members.groupBy("key", "group").count()
    largest_component = F.max(struct("count", "group"))["group"].alias("main_group")
    unresolved_buckets = (
        component_sizes.groupBy("key")
        .agg(largest_component, F.count("*").alias("groups"))
        .where("groups > 1")
    )
    large_component_id = when(col("count") > matching.crowd_size, col("group")).alias(
        "crowd"
    )
    component_labels = lookup_join(component_sizes, unresolved_buckets, ["key"]).select(
        "key", "group", large_component_id, expr("group <> main_group AS stray")
    )
    return lookup_join(members, component_labels, ["key", "group"])


def _with_pivots(members: DataFrame, seed: int) -> DataFrame:
    """Pair outliers with three pivots from each large component in their bucket, and three from the remaining forms.

    One pivot is sampled by hash. The others are the shortest and longest forms, which are the most likely to match a
    truncated or extended line.
    """
    form = struct("length", "form", "fingerprint", "group")
    selected_forms = array(
        F.min(form), F.max(form), min_by(form, xxhash64("form", lit(seed)))
    ).alias("chosen")
    pivots = (
        members.groupBy("key", "crowd")
        .agg(selected_forms)
        .select("key", inline(array_distinct("chosen")))
    )
    return lookup_join(
        members.where("stray"), _add_other_prefix(pivots), ["key"]
    ).where("group <> other_group")


def _within_reach(
    members: DataFrame, texts: DataFrame, matching: LineMatchingConfig
) -> DataFrame:
    """Pair outliers with the forms of other components in their bucket, pruning by the triangle inequality.

    Each large component is partitioned into rings by an upper bound on the edit distance from its centre. An outlier
    skips a whole ring if its own distance from the centre exceeds that bound by more than the allowed edits.
    """
    large_component_forms = (
        members.where("crowd IS NOT NULL").select("crowd", "form", "copies").distinct()
    )
    centres = large_component_forms.groupBy("crowd").agg(
        F.max(struct("copies", "form"))["form"].alias("form")
    )
    centres = centres.join(texts, "form").selectExpr("crowd", "line AS centre")

    def compute_centre_distances(forms: DataFrame, distance: Column) -> DataFrame:
        return lookup_join(
            lookup_join(forms, texts, ["form"]), centres, ["crowd"]
        ).select("form", "crowd", distance)

    radii = compute_centre_distances(
        large_component_forms,
        _edits_at_most(col("line"), col("centre")).alias("radius"),
    )
    ring_id = xxhash64("key", "crowd", F.length(F.bin("radius")))
    ring_members = materialize(
        lookup_join(members, radii, ["form", "crowd"], "left").withColumn(
            "ring", ring_id
        ),
        "crowd-rings",
    )
    ring_bounds = (
        F.max("radius").alias("radius"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    rings = ring_members.groupBy("key", "crowd", "ring").agg(*ring_bounds)

    max_edits = matching.allowed_edits(col("length"), col("longest"))
    probes = lookup_join(members.where("stray").drop("crowd"), rings, ["key"]).where(
        "NOT crowd <=> group"
    )
    probes = probes.where(
        col("length").between(col("shortest") - max_edits, col("longest") + max_edits)
    )
    probes = materialize(probes, "crowd-visits")
    centre_distances = compute_centre_distances(
        probes.select("form", "crowd").dropna().distinct(),
        levenshtein("line", "centre").alias("gap"),
    )
    is_in_range = isnull("crowd") | (col("gap") <= col("radius") + max_edits)
    probes = materialize(
        lookup_join(probes, centre_distances, ["form", "crowd"], "left").where(
            is_in_range
        ),
        "crowd-strays",
    )
    keyed_members, keyed_probes = (
        rows.withColumn("key", col("ring")) for rows in (ring_members, probes)
    )
    return salted_join(
        _add_other_prefix(keyed_members),
        keyed_probes,
        ["key"],
        ["other_form"],
        FORMS_PER_SALT,
    ).where("group <> other_group")


def _fetch_normalised_lines(documents: DataFrame, forms: DataFrame) -> DataFrame:
    """Fetch the `line` of each given form from its first occurrence, so that no other line's text is shuffled."""
    requested_lines = (
        forms.select("first.*", "form")
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list("line_no").alias("wanted"))
    )
    requested_lines = materialize_for_join(requested_lines, "wanted-lines")
    matched_documents = lookup_join(
        split_by_bloom_filter(
            documents.select(*document_key(), "text"), requested_lines, ["doc_id"]
        ).possible,
        requested_lines,
        DOCUMENT_KEY,
    )
    words_per_line = transform(
        "wanted", lambda line_no: _extract_words(col("lines")[line_no])
    )
    tokenized = matched_documents.select(
        "wanted", split("text", "\n").alias("lines")
    ).select(explode(words_per_line).alias("words"))
    return tokenized.select(
        xxhash64("words").alias("form"), array_join("words", " ").alias("line")
    ).distinct()


def _verified(
    pairs: DataFrame, texts: DataFrame, matching: LineMatchingConfig
) -> DataFrame:
    """Return the pairs within their allowed edits. Quadratic Levenshtein runs only where linear bounds are inconclusive."""
    pairs_with_text = lookup_join(
        lookup_join(pairs, texts.toDF("node", "line"), ["node"]),
        texts.toDF("lower", "other_line"),
        ["lower"],
    )
    line, other = col("line"), col("other_line")

    def is_within_max_edits(trimmed: Column, max_edits: Column) -> Column:
        left, right = trimmed["own"], trimmed["theirs"]
        passes_greedy_bound = (_unshared_word_cost(left, right) <= max_edits) & (
            _edits_at_most(left, right) <= max_edits
        )
        passes_any_bound = passes_greedy_bound | (
            _wordwise_edit_cost(left, right) <= max_edits
        )
        passes_exact_check = call_function("levenshtein", left, right, max_edits) >= 0
        return (
            (F.length(left) > MIN_WALK_LENGTH) & passes_any_bound
        ) | passes_exact_check

    max_edits = matching.allowed_edits(F.length(line), F.length(other))
    is_similar = _word_replacement_cost(line, other) <= max_edits
    is_similar |= evaluate_once(
        is_within_max_edits, _middles(*_order_longer_first(line, other)), max_edits
    )
    return materialize(
        pairs_with_text.where(is_similar).select("node", "lower"), "line-links"
    )


def _order_longer_first(line: Column, other: Column) -> tuple[Column, Column]:
    """Put the longer line first: `_edits_at_most` handles any insertion in its first line, but only short ones in its second."""
    is_ordered = octet_length(line) >= octet_length(other)
    return when(is_ordered, line).otherwise(other), when(is_ordered, other).otherwise(
        line
    )


def _middles(line: Column, other: Column) -> Column:
    """Return both lines as `own` and `theirs`, without their common leading and trailing words. Edit distance is preserved."""

    def common_prefix_length(left: Column, right: Column) -> Column:
        matches = zip_with(
            left, right, lambda left_word, right_word: left_word.eqNullSafe(right_word)
        )
        return array_position(array_append(matches, False), False).cast("int") - 1

    def trim_common_words(left: Column, right: Column) -> Column:
        max_trim = least(size(left), size(right)) - 1

        def trim_pair(prefix_length: Column, suffix_length: Column) -> Column:
            def trim_line(words: Column) -> Column:
                return array_join(
                    F.slice(
                        words,
                        prefix_length + 1,
                        size(words) - least(prefix_length + suffix_length, max_trim),
                    ),
                    " ",
                )

            return struct(
                trim_line(left).alias("own"), trim_line(right).alias("theirs")
            )

        prefix_length = least(common_prefix_length(left, right), max_trim)
        suffix_length = common_prefix_length(reverse(left), reverse(right))
        return evaluate_once(trim_pair, prefix_length, suffix_length)

    return evaluate_once(trim_common_words, split(line, " "), split(other, " "))


def _word_replacement_cost(line: Column, other: Column) -> Column:
    """Return the cost of replacing each word that differs from the one at the same position and inserting any extra words."""

    def word_cost(left_word: Column, right_word: Column) -> Column:
        max_length = greatest(F.length(left_word), F.length(right_word))
        return (
            when(left_word == right_word, 0)
            .when(left_word != right_word, max_length)
            .otherwise(max_length + 1)
        )

    costs = zip_with(split(line, " "), split(other, " "), word_cost)
    return aggregate(costs, lit(0), lambda acc, x: acc + x)


def _unshared_word_cost(line: Column, other: Column) -> Column:
    """Return the length of the words found only in the first line, a much cheaper lower bound on `_edits_at_most`."""
    return F.length(array_join(array_except(split(line, " "), split(other, " ")), " "))


def _wordwise_edit_cost(line: Column, other: Column) -> Column:
    """Return the sum of the edit distances between words at the same position, or null if the word counts differ.

    Also null for up to `FEW_WORDS_THRESHOLD` words, where it would be barely cheaper than the exact edit distance.
    """

    def word_cost(left_word: Column, right_word: Column) -> Column:
        return when(left_word == right_word, 0).otherwise(
            levenshtein(left_word, right_word)
        )

    def total_cost(left: Column, right: Column) -> Column:
        total = aggregate(
            zip_with(left, right, word_cost), lit(0), lambda acc, x: acc + x
        )
        return when(
            (size(left) == size(right)) & (size(left) > FEW_WORDS_THRESHOLD), total
        )

    return evaluate_once(total_cost, split(line, " "), split(other, " "))


def _edits_at_most(line: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance: greedily align matching words and replace everything in between.

    Where the lines diverge, the alignment looks ahead in the other line for the trigram starting at the current word. It
    periodically extends the lookahead by twice the number of skipped words, so it can recover after a long replaced passage.
    """

    def hash_trigrams(words: Column) -> Column:
        return transform(
            words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
        )

    def span_length(words: Column, offset: Column, word_count: Column) -> Column:
        return (
            F.length(array_join(F.slice(words, offset + 1, word_count), ""))
            + word_count
        )

    def alignment_cost(
        left: Column, left_trigrams: Column, right: Column, right_trigrams: Column
    ) -> Column:
        def cost_up_to(state: Column, left_pos: Column, right_pos: Column) -> Column:
            left_gap = span_length(left, state["own"], left_pos - state["own"])
            return state["cost"] + greatest(
                left_gap, span_length(right, state["their"], right_pos - state["their"])
            )

        def step(state: Column, left_pos: Column) -> Column:
            def advance_to_match(right_pos: Column) -> Column:
                next_state = make_state(
                    left_pos + 1, right_pos + 1, cost_up_to(state, left_pos, right_pos)
                )
                return when(right_pos >= state["their"], next_state).otherwise(state)

            skipped = left_pos - state["own"]
            diagonal_pos = state["their"] + skipped
            lookahead = LOOKAHEAD_WORDS + when(
                skipped % FAR_LOOKAHEAD_INTERVAL == 0, 2 * skipped
            ).otherwise(0)
            match_offset = array_position(
                F.slice(right_trigrams, state["their"] + 1, lookahead),
                left_trigrams[left_pos],
            )
            match_pos = state["their"] + match_offset.cast("int") - 1
            state_after_gap = evaluate_once(
                advance_to_match,
                when(
                    get(right, diagonal_pos) == left[left_pos], diagonal_pos
                ).otherwise(match_pos),
            )
            is_aligned = (left_pos == state["own"]) & (
                get(right, state["their"]) == left[left_pos]
            )
            return when(
                is_aligned, make_state(left_pos + 1, state["their"] + 1, state["cost"])
            ).otherwise(state_after_gap)

        positions = sequence(lit(0), size(left) - 1)
        initial_state = make_state(lit(0), lit(0), lit(0))
        return aggregate(
            positions,
            initial_state,
            step,
            lambda state: cost_up_to(state, size(left), size(right)),
        )

    def make_state(left_pos: Column, right_pos: Column, cost: Column) -> Column:
        return struct(
            left_pos.alias("own"), right_pos.alias("their"), cost.alias("cost")
        )

    def align(left: Column, right: Column) -> Column:
        return evaluate_once(
            alignment_cost, left, hash_trigrams(left), right, hash_trigrams(right)
        )

    return evaluate_once(align, split(line, " "), split(other, " "))
