import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelfpulse.llm import queries
from shelfpulse.llm.warc import read_archive, write_archive
from shelfpulse.llm.warc_records import (
    CorruptArchive,
    Page,
    build_compressed_record,
    read_records,
)
from shelfpulse.sources.files import HadoopFolder
from tests.llm.corpus import read_input_rows, random_text, table
from tests.support import rows

PAGES_DDL = "page_id long, url string, html string"
SMALL_FILE_OPTIONS = {"file_bytes": 6000, "min_shards": 3}


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(1)
    bodies = [
        "the same" if n % 3 == 0 else random_text(rng, 9000 if n == 50 else 100)
        for n in range(120)
    ]
    return table(
        spark,
        [(n, f"https://shop.example/{n}", body) for n, body in enumerate(bodies)],
        PAGES_DDL,
    )


def read_archive_bytes(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(pages, tmp_path):
    manifest = sorted(
        write_archive(
            pages, str(tmp_path / "with space"), **SMALL_FILE_OPTIONS
        ).collect()
    )
    files = read_archive_bytes(tmp_path / "with space")
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert len(files) > 6 and [row.records for row in manifest if row.bytes > 6000] == [
        1
    ]
    records = list(read_records(io.BytesIO(gzip.decompress(b"".join(files.values())))))
    assert [record.page_id for record in records] == list(range(120))
    assert len({record.record_id for record in records}) == 120
    assert {record.refers_to for record in records} == {None, 117}


def test_failed_write_is_not_visible_and_retry_writes_identical_files(
    spark, pages, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopFolder, "publish_json", raise_connection_error)
        write_archive(pages, str(tmp_path), **SMALL_FILE_OPTIONS)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))

    first_attempt_files = read_archive_bytes(tmp_path)
    write_archive(pages.repartition(7), str(tmp_path), **SMALL_FILE_OPTIONS)
    assert read_archive_bytes(tmp_path) == first_attempt_files and not list(
        tmp_path.glob("*.open")
    )
    assert read_archive(spark, str(tmp_path)).count() == 120
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))

    # Simulate corruption by truncating one file.
    (tmp_path / min(first_attempt_files)).write_bytes(b"")
    with pytest.raises(PythonException, match="CorruptArchive"):
        read_archive(spark, str(tmp_path)).count()


def test_edge_case_pages_round_trip(spark, tmp_path):
    # The injected record and header are synthetic test data.
    injected_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0ação"
    edge_cases = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/é x\r\nWARC-Type: x", injected_record),
        (None, "u", injected_record),
    ]
    large_pages = [(4, "u", "x" * 9_000_000)] * 2
    write_archive(
        table(spark, edge_cases + large_pages, PAGES_DDL),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    assert rows(
        read_archive(spark, str(tmp_path)),
        "page_id",
        "url",
        "refers_to",
        "payload_bytes",
        "payload",
    ) == [
        (None, "u", 3, len(injected_record.encode()), None),
        (1, "about:blank", None, 0, b""),
        (2, "about:blank", None, 0, b""),
        (
            3,
            "http://a/%C3%A9%20x%0D%0AWARC-Type:%20x",
            None,
            len(injected_record.encode()),
            injected_record.encode(),
        ),
        (4, "u", None, 9_000_000, b"x" * 9_000_000),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, [], PAGES_DDL), str(tmp_path)).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()


# Each case simulates a different kind of corruption.
@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-9], lambda data: data.replace(b"body", b"bady"), bytes.lower],
)
def test_corrupt_records_are_rejected(damage):
    record = gzip.decompress(
        build_compressed_record(Page(1, "u"), b"some body", "2025-01-01T00:00:00Z")
    )
    with pytest.raises(CorruptArchive):
        list(read_records(io.BytesIO(damage(record))))


def test_input_pages_round_trip(spark, data_dir):
    payloads = sorted(
        (page_id, (html or "").encode())
        for page_id, html in read_input_rows(data_dir, "pages", "page_id", "html")
    )
    last_id_by_payload = {payload: page_id for page_id, payload in payloads}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]
    assert rows(queries.warc_round_trip(spark, data_dir).drop("file")) == expected
