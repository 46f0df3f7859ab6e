"""Entry points that run each corpus operator over its full input table, as functions of `(spark, data_dir)`.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn,
role, text) as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from shelfpulse.llm.alignment import (
    align_tokens,
    encode_corpus,
    count_links,
    compute_link_support,
)
from shelfpulse.llm.chat import compute_conversation_digests, format_conversations
from shelfpulse.llm.decontamination import build_contamination_report
from shelfpulse.llm.descent import build_index
from shelfpulse.llm.encoders import TokenizerFile
from shelfpulse.llm.frames import materialize_for_join
from shelfpulse.llm.language import fit_language_model, identify_languages
from shelfpulse.llm.lines import remove_duplicate_lines
from shelfpulse.llm.mixing import compute_repetition_rates, resample_documents
from shelfpulse.llm.neighbours import find_nearest_neighbours
from shelfpulse.llm.repeats import remove_duplicate_substrings
from shelfpulse.llm.secrets import (
    INFERRED_KIND,
    SECRET_RULES,
    find_secrets,
    fit_secret_formats,
    extract_rule_credentials,
)
from shelfpulse.llm.simhash import find_near_duplicate_groups
from shelfpulse.llm.spelling import (
    group_spelling_variants,
    count_words,
    extract_word_occurrences,
)
from shelfpulse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shelfpulse.llm.warc import read_archive, write_archive
from shelfpulse.session import apply_defaults, new_work_path

NUM_FOLDS = 5
QUERY_STRIDE = 100
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def held_out() -> Column:
    """Flag the holdout set excluded from training: 20% of documents by CRC32 of `doc_id`, plus rows with a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True)
    ).alias("held_out")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language and flag predictions that are too distant to be reliable."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(
        documents, fit_language_model(documents.where(~held_out()))
    ).select(
        "doc_id",
        held_out(),
        col("nearest_lang").alias("lang_pred"),
        col("lang_score").alias("score"),
        col("lang_rejected").alias("rejected"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return build_contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding the vector itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        build_index(embeddings), embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    )
    return neighbours.orderBy("query_id", "rank")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (Hamming distance at most 3)."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its document count."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return resample_documents(documents, compute_repetition_rates(documents))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared work directory, then read back each record's metadata."""
    archive_dir = new_work_path(spark, "warc")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    file_name = substring_index("path", "/", -1).alias("file")
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", file_name
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets that match the fixed rules or the formats inferred from those matches.

    A rule's span covers the full regex match, so an assignment's span starts at its keyword.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = find_secrets(
        documents, fit_secret_formats(extract_rule_credentials(documents), documents)
    )
    rule_kinds = [kind for kind, *_ in SECRET_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        start = span["start"] - span["lead"]
        kind_rank = array_position(lit([*rule_kinds, INFERRED_KIND]), span["kind"])
        return struct(
            start,
            kind_rank,
            concat_ws(":", span["kind"], start, span["end"]).alias("entry"),
        )

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["entry"], ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        serialize_spans("secrets").alias("spans"),
        size(filter_by_kind(INFERRED_KIND)).cast("long").alias("n_inferred"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus.

    The digest is computed over the remaining bytes. In `text`, partially removed characters become U+FFFD.
    """
    cleaned = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        length=400,
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("removed") > 0).alias("has_repeats"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    doc_labels = materialize_for_join(
        train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    return fit_toxicity(documents.join(doc_labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it at both 0.5 and its language-specific threshold."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out(),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        col("toxicity_threshold").alias("threshold"),
        col("toxicity_rejected").alias("rejected"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of its links.

    Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer_files = (
        TokenizerFile.read(os.path.join(resolved_dir, name))
        for name in ALIGNED_TOKENIZERS
    )
    corpus = encode_corpus(
        read_corpus_table(spark, data_dir, "documents"), *tokenizer_files
    )
    size_columns = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_cuts"}
    digests = align_tokens(corpus).select(
        "row_id",
        *(
            size(array_column).cast("long").alias(name)
            for name, array_column in size_columns.items()
        ),
        when(col("groups") != "", sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
    )
    alignment_stats = compute_link_support(corpus, count_links(corpus)).join(
        digests, "row_id"
    )
    return alignment_stats.select(
        "doc_id", *size_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, then hash the turns and the masked text parsed back from the output."""
    return compute_conversation_digests(
        format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to its more frequent spelling, if any."""
    return group_spelling_variants(
        count_words(
            extract_word_occurrences(read_corpus_table(spark, data_dir, "documents"))
        )
    )
