"""Tests for parsing CSV files and uploads. The malformed inputs are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime
from random import Random

import pytest
from accordant.functions.missing import MISSING_MARKERS
from accordant.sources.tables import SCHEMAS
from accordant.sources.uploads import ParsedUploads
from tests.support import assert_same_rows, create_df


def write_csv_file(tmp_path, content, name="source.csv"):
    (tmp_path / name).write_bytes(content)
    return str(tmp_path / name)


def collect_ordered_rows(source):
    return [
        tuple(row)
        for row in source.rows.orderBy(source.order_column)
        .drop(source.order_column)
        .collect()
    ]


def create_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 16)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def generate_fuzz_texts():
    rng = Random(0)
    tokens = [
        "a",
        "é",
        "NA",
        " ",
        ",",
        ",",
        ";",
        "\t",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\u2028",
    ]
    return [
        "".join(rng.choices(tokens, k=rng.choice([3, 20, 150]))) for _ in range(600)
    ]


def reference_records(text, delimiter):
    """Parse ``text`` with the csv module. Return None if an unclosed quote consumes the appended sentinel line."""
    reader = csv.reader(
        io.StringIO(text + "\nEND", newline=""),
        delimiter=delimiter,
        skipinitialspace=True,
    )
    *records, last_record = filter(None, reader)
    return records if last_record == ["END"] else None


def reference_cells(text):
    if not (records := reference_records(text, max(",;\t", key=text.count))):
        return []
    header, *body = records
    padded_records = [
        record + [""] * (len(header) - len(record))
        for record in body
        if len(record) <= len(header)
    ]
    return [
        (
            row_index,
            column_index,
            header[column_index],
            None if cell in MISSING_MARKERS else cell,
        )
        for row_index, record in enumerate(padded_records)
        for column_index, cell in enumerate(record)
    ]


def test_upload_parsing_matches_csv_module(either_spark):
    texts = generate_fuzz_texts()
    now = datetime.now(UTC)
    uploads = [
        (upload_id, 1, None, "", now, text.encode())
        for upload_id, text in enumerate(texts)
    ]
    expected = [
        (upload_id, *cell)
        for upload_id, text in enumerate(texts)
        for cell in reference_cells(text)
    ]
    assert_same_rows(
        ParsedUploads(create_df(either_spark, SCHEMAS["uploads"], uploads)).cells(),
        expected,
    )


def test_long_quoted_field_is_not_truncated(spark):
    content = b'note\n"' + b'a""\n,' * 100_000 + b'"\n'
    uploads_df = create_df(
        spark, SCHEMAS["uploads"], [(1, 1, None, "", datetime.now(UTC), content)]
    )
    assert [row.cell for row in ParsedUploads(uploads_df).cells().collect()] == [
        'a"\n,' * 100_000
    ]
