"""Synthetic text generators and shared helpers for the corpus tests."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.sources.tables import create_local_relation

SYLLABLES = {
    "en": "th er an ing on st ble ou ea sh wh ly".split(),
    "de": "sch ung ein keit ch be ü lich tz pf ver ß".split(),
    "ru": "ст ов ни пр ко ая ть ро же чи ый да".split(),
}

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    document version line_no form key group size weight rate masses identity owner data fingerprint stays gone leaks
    count tokens hash content payload original node vector share verdict row_id a_tokens part whole turns place bucket
    rest length root a.b
""".split()


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, word_count: int, lang: str = "en") -> str:
    return " ".join(words(rng, word_count, lang))


def replace_random_word(rng: random.Random, text: str) -> str:
    tokens = text.split(" ")
    tokens[rng.randrange(len(tokens))] = random_text(rng, 1)
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Sequence[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that could collide with an operator's internal ones."""
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_local_relation(spark, rows, ddl)
        .repartition(3)
        .select("*", *extra_columns)
    )


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for node in nodes:
        members, frontier = set(), set() if node in components else {node}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - members
            )
        components.update(dict.fromkeys(members, frozenset(members)))
    return components
