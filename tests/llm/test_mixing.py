import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, length

from shelfpulse.llm import queries
from shelfpulse.llm.mixing import (
    inverse_cdf,
    poisson_pmf,
    compute_repetition_rates,
    resample_documents,
)
from tests.llm.corpus import read_input_rows, table
from tests.support import rows

DOCUMENTS_DDL = "doc_id long, text string, source string"
RESULT_COLUMNS_DDL = "copy_no string, shuffle_key string"


def test_inverse_cdf_matches_cumulative_poisson_pmf(spark):
    cases = [
        (rate, draw)
        for rate in (1e-9, 0.3, 1.0, 7.5, 40.0, 2000.0)
        for draw in (1e-12, 0.1, 0.5, 0.9, 0.999999)
    ]

    def poisson_quantile(rate: float, draw: float) -> int:
        probabilities = (
            math.exp(n * math.log(rate) - rate - math.lgamma(n + 1))
            for n in range(3000)
        )
        return next(n for n, cdf in enumerate(accumulate(probabilities)) if cdf >= draw)

    draws = spark.createDataFrame(cases, "rate double, draw double")
    result = draws.withColumn("count", inverse_cdf(poisson_pmf("rate"), col("draw")))
    assert rows(result) == [(*case, poisson_quantile(*case)) for case in cases]


def test_resampling_matches_source_weights_and_shuffles_deterministically(spark):
    sources = ["hot"] * 6000 + ["rare"] * 500 + [None] * 1000 + ["unwanted"] * 500
    documents = table(
        spark,
        [(n, "text" if n % 9 else None, source) for n, source in enumerate(sources)],
        DOCUMENTS_DDL,
    )
    rates = compute_repetition_rates(
        documents, {"hot": 1, "rare": 2, None: 1, "absent": 9}
    )
    assert dict(rows(rates, "source", "rate")) == pytest.approx(
        {None: 2, "hot": 1 / 3, "rare": 8, "unwanted": 0}
    )

    resampled = resample_documents(documents, rates).collect()
    assert (
        list(resampled[0].asDict()) == [*documents.columns, "copy_no", "shuffle_key"]
        and resampled[0].rate == "rate"
    )
    assert Counter(row.source for row in resampled) == pytest.approx(
        {"hot": 2000, "rare": 4000, None: 2000}, rel=0.07
    )
    rare_copy_counts = Counter(row.doc_id for row in resampled if row.source == "rare")
    assert np.var(list(rare_copy_counts.values())) == pytest.approx(8, rel=0.2)
    assert len({(row.doc_id, row.copy_no) for row in resampled}) == len(resampled)
    assert (
        abs(np.corrcoef(range(len(resampled)), [row.doc_id for row in resampled])[0, 1])
        < 0.05
    )
    assert resample_documents(documents.repartition(5), rates).collect() == resampled
    assert resample_documents(documents, rates, seed=1).take(5) != resampled[:5]


def reference_copy_count(doc_id: int, text: str, rate: float) -> int:
    """Hash the seed, ID and text as Spark does to get a uniform draw, then invert the Poisson CDF."""
    row_hash = 42
    for part in (bytes(8), doc_id.to_bytes(8, "little"), text.encode()):
        row_hash = xxhash.xxh64_intdigest(part, row_hash)
    draw = (
        (xxhash.xxh64_intdigest(row_hash.to_bytes(8, "little"), 42) >> 12) + 0.5
    ) / 2**52
    probabilities = (rate**n * math.exp(-rate) / math.factorial(n) for n in range(100))
    return next(n for n, cdf in enumerate(accumulate(probabilities)) if cdf >= draw)


def test_copy_counts_match_reference_with_long_texts_duplicate_rows_and_column_collisions(
    spark,
):
    records = [(n, f"text {n}") for n in range(300)] + [
        (300, "long " * 400_000),
        (301, ""),
        *[(302, "twice")] * 2,
    ]
    documents = table(
        spark,
        [(*record, "web", "old", "old") for record in records],
        f"{DOCUMENTS_DDL}, {RESULT_COLUMNS_DDL}",
    )
    resampled = resample_documents(
        documents, compute_repetition_rates(documents, epochs=3.5)
    )
    assert resampled.columns == documents.columns
    expected = [
        (doc_id, copy_no, len(text))
        for doc_id, text in records
        for copy_no in range(reference_copy_count(doc_id, text, 3.5))
    ]
    assert rows(resampled.select("doc_id", "copy_no", length("text"))) == sorted(
        expected
    )


def test_default_weights_scale_with_power_of_source_size(spark):
    edge_cases = [(None, "x" * 100, "small"), (2, None, "empty"), (2, None, "empty")]
    documents = table(spark, [(1, "x" * 900, "large"), *edge_cases], DOCUMENTS_DDL)
    rates = compute_repetition_rates(documents, epochs=2, size=length("text"))
    expected = [
        ("empty", 0.0, 0.0),
        ("large", 0.75, pytest.approx(5 / 3)),
        ("small", 0.25, 5.0),
    ]
    assert rows(rates, "source", "target_share", "rate") == expected
    assert "small" in {
        row.source for row in resample_documents(documents, rates).collect()
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = table(spark, [], DOCUMENTS_DDL)
    assert resample_documents(empty_df, compute_repetition_rates(empty_df)).isEmpty()
    with pytest.raises(ValueError):
        compute_repetition_rates(empty_df, {"a": -1})


def test_source_mixing_query_returns_about_one_epoch(spark, data_dir):
    texts = dict(read_input_rows(data_dir, "documents", "doc_id", "text"))
    result = queries.source_mixing(spark, data_dir).collect()
    assert abs(len(result) - len(texts)) < 4 * math.sqrt(len(texts))
    assert all(row.text == texts[row.doc_id] for row in result)
