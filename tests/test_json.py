"""Tests for split reads of large JSON array files and for attribute extraction. All malformed JSON is synthetic."""

import json

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfpulse.operators.attributes import extract_product_attributes
from shelfpulse.schemas import CATALOG_SNAPSHOTS
from shelfpulse.sources.json_arrays import read_json_arrays
from tests.builders import make_document, make_df
from tests.support import assert_same_table, rows, settings

DDL = "id int, text string, items array<struct<sku string, price decimal(18,4)>>, nested string"

DOCUMENTS = [
    {
        "id": n,
        "text": '\n  {"ação": 🛒},\n]' * (n % 5),
        "items": [{"sku": "0", "price": n / 7}],
        "nested": [{"a": {}}],
    }
    for n in range(300)
] + [{}]


def write_text_file(tmp_path, text: str, filename: str = "a catalog.json") -> str:
    (tmp_path / filename).write_bytes(text.encode())
    return str(tmp_path / filename)


@pytest.mark.parametrize(
    ("indent", "newline", "split_bytes"),
    [(2, "\n", 997), (4, "\r\n", 4096), ("\t", "\n", 7001)],
)
def test_split_read_of_indented_array_matches_single_task_read(
    spark, tmp_path, indent, newline, split_bytes
):
    path = write_text_file(
        tmp_path,
        json.dumps(DOCUMENTS, indent=indent, ensure_ascii=False).replace("\n", newline)
        + newline,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        split_df, unsplit_df = (
            read_json_arrays(spark, [path], DDL, split_threshold)
            for split_threshold in (0, 10**9)
        )
        task_counts = [
            df.groupBy(spark_partition_id()).count().count()
            for df in (split_df, unsplit_df)
        ]
        assert_same_table(split_df, unsplit_df, json_columns=["nested"])
    assert (
        task_counts[0] > 5
        and task_counts[1] == 1
        and unsplit_df.count() == len(DOCUMENTS)
    )


def validate_read_and_count_tasks(spark, path: str, split_bytes: int) -> int:
    """Assert that a split read matches a single-task read, and return the number of tasks that produced rows."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        split_df, unsplit_df = (
            read_json_arrays(spark, [path], DDL, split_threshold)
            for split_threshold in (0, 10**9)
        )
        assert_same_table(split_df, unsplit_df, json_columns=["nested"])
        return split_df.groupBy(spark_partition_id()).count().count()


@pytest.mark.parametrize(
    ("style", "split_bytes"),
    [({}, 997), ({"separators": (",", ":")}, 1500), ({"indent": 0}, 4096)],
)
def test_unindented_array_is_split_across_tasks(spark, tmp_path, style, split_bytes):
    edge_cases = [
        {"id": -1, "text": '},{"id": 1, {"id":{'},
        {"text": "id", "id": -2},
        {"id": -3, "nested": {"ids": 1}},
    ]
    path = write_text_file(
        tmp_path, json.dumps(DOCUMENTS + edge_cases * 9, ensure_ascii=False, **style)
    )
    assert validate_read_and_count_tasks(spark, path, split_bytes) > 5


@pytest.mark.parametrize(
    "nested", [{"id": 1}, [{"id": 1}, {"id": 2}, {"id": 3}], [[{"id": 1}]]]
)
def test_array_is_not_split_when_nested_object_matches_document_prefix(
    spark, tmp_path, nested
):
    path = write_text_file(
        tmp_path, json.dumps([*DOCUMENTS, {"id": -1, "nested": nested}, *DOCUMENTS])
    )
    assert validate_read_and_count_tasks(spark, path, 4096) == 1


@pytest.mark.parametrize("ending", ["}]}, ", "}]}", "}]", '"id": 1'])
def test_read_fails_on_truncated_single_line_array(spark, tmp_path, ending):
    text = json.dumps(DOCUMENTS[:3])
    path = write_text_file(tmp_path, text[: text.index(ending) + len(ending)])
    with pytest.raises(
        Exception, match="ends before its array|MALFORMED_RECORD|FAILED_READ_FILE"
    ):
        read_json_arrays(spark, [path], DDL, 0).collect()


def test_reads_directory_with_splittable_and_unsplittable_files(spark, tmp_path):
    file_contents = [
        json.dumps(DOCUMENTS[:2], indent=indent) for indent in (None, 0, 1, 2)
    ]
    file_contents += ["[]", '[\n  {"id": 0}, {"id": 1}\n]']
    for i, text in enumerate(file_contents):
        write_text_file(tmp_path, text, f"{i}.json")
    assert rows(
        read_json_arrays(spark, [str(tmp_path)], DDL, 0).groupBy("id").count()
    ) == [(0, 5), (1, 5)]


@pytest.mark.parametrize("ending", ["\n  },", "\n  }", "\n    ]", '"id": 1'])
def test_read_fails_on_truncated_indented_array(spark, tmp_path, ending):
    text = json.dumps(DOCUMENTS[:3], indent=2)
    path = write_text_file(tmp_path, text[: text.index(ending) + len(ending)])
    with pytest.raises(Exception, match="ends before its array|MALFORMED_RECORD"):
        read_json_arrays(spark, [path], DDL, 0).collect()


def test_extracts_only_string_attributes_matching_expected_schema(spark):
    properties_json = r"""[{"name": "x", "name": "Cor", "values": ["A\nB", "a", "a", 1, null, ["b"]]}, 7, null,
        {"name": 5, "values": ["c"]}, {"name": "Peso", "values": "d"}, {"Name": "Peso", "values": ["e"]}]"""
    groups_json = """[{"name": "Geral", "specifications": [{"name": "", "values": [""]}]}, {"name": "Vazio"},
        {"name": 3, "specifications": [null, {"name": "Cor", "values": ["a"]}]}]"""
    clusters_json = '{"1": "a", "1": "b", "2": 2}'
    documents = [
        make_document(
            0,
            "1",
            properties=properties_json,
            specification_groups=groups_json,
            product_clusters=clusters_json,
        ),
        make_document(
            0,
            None,
            properties=properties_json,
            cluster_highlights='[{"id": "1", "name": "b"}, {"id": 2, "name": "c"}]',
        ),
        make_document(
            0,
            "more",
            properties=f"{properties_json} x",
            product_clusters=f"{clusters_json}]",
            cluster_highlights=f"{clusters_json},1",
        ),
        make_document(
            0,
            "misshapen",
            properties='{"name": "Cor", "values": ["a"]}',
            product_clusters='"{}"',
        ),
        make_document(
            0,
            "invalid",
            properties="",
            specification_groups="[{",
            product_clusters="{'1': 'a'}",
        ),
        make_document(1, "1", properties='[{"name": "Cor", "values": ["a"]}]'),
    ]
    assert rows(
        extract_product_attributes(
            make_df(spark, CATALOG_SNAPSHOTS, documents * 2)
        ).drop("run_ts")
    ) == [
        (None, "cluster_highlights", None, "1", "b", 1),
        (None, "properties", None, "Cor", "A\nB", 2),
        (None, "properties", None, "Cor", "a", 2),
        ("1", "product_clusters", None, "1", "b", 1),
        ("1", "properties", None, "Cor", "A\nB", 2),
        ("1", "properties", None, "Cor", "a", 1),
        ("1", "properties", None, "Cor", "a", 2),
        ("1", "specification_groups", None, "Cor", "a", 1),
        ("1", "specification_groups", "Geral", "", "", 1),
    ]
