"""Schema profiling of the keys and value types present in the raw feed.

Extraction silently turns a renamed key or a price sent as a string into a null. Comparing this profile across
collection runs reveals such schema drift on the day it happens.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from shelfpulse.operators.feed import extract_raw_products
from shelfpulse.operators.joins import lookup_join
from shelfpulse.session import materialize

ROOT_PATH = "$"
VALUE_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_schema(pages: DataFrame) -> DataFrame:
    """Return the value count, product count and product share per run, `key_path` and `value_type`.

    A path such as `$.items[].ean` has `.key` for each object member and `[]` for each array element, to any depth.
    Every product that is a JSON object is counted, including malformed and duplicate ones. Spark has no built-in
    to traverse JSON of arbitrary depth, so tasks do that in Python and emit partial counts per path and batch.
    """

    def iter_path_types(raw_json: str) -> Iterator[tuple[str, str]]:
        stack = [(ROOT_PATH, json.loads(raw_json, parse_int=float))]
        while stack:
            path, value = stack.pop()
            yield path, VALUE_TYPES[type(value)]
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]

    def count_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, (batch.drop_null() for batch in batches)):
            value_counts, product_counts = Counter(), Counter()
            for micros, raw_json in zip(batch["micros"].to_pylist(), batch["raw"]):
                occurrences = [
                    (micros, *path_type)
                    for path_type in iter_path_types(raw_json.as_py())
                ]
                value_counts.update(occurrences)
                product_counts.update(set(occurrences))
            columns = zip(
                *(
                    (*key, value_counts[key], product_counts[key])
                    for key in value_counts
                )
            )
            yield pa.record_batch(
                list(columns),
                names=["micros", "key_path", "value_type", "found", "holders"],
            )

    raw_products = extract_raw_products(pages).select(
        unix_micros("run_ts").alias("micros"), "raw"
    )
    counts = materialize(
        raw_products.mapInArrow(
            count_path_types,
            "micros bigint, key_path string, value_type string, found bigint, holders bigint",
        )
        .groupBy(timestamp_micros("micros").alias("run_ts"), "key_path", "value_type")
        .agg(
            F.sum("found").alias("value_count"), F.sum("holders").alias("product_count")
        )
    )
    is_root = col("key_path") == ROOT_PATH
    totals = counts.where(is_root).select(
        "run_ts", col("product_count").alias("products")
    )
    share = (col("product_count") / col("products")).alias("product_share")
    return lookup_join(counts.where(~is_root), totals, ["run_ts"]).select(
        *counts.columns, share
    )
