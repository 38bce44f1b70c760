"""Tests for CSV reading and writing against Python's csv module. All malformed text is synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from pathlib import Path

import pytest

from quitanda import InputError
from quitanda.schemas import TableSchema
from quitanda.session import settings
from quitanda.sources.csv import (
    MISSING_TOKENS,
    read_csv,
    read_header,
    write_csv,
    write_single_csv_files,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = TableSchema({"id": "int", "title": "string", "text": "string"})
TEXT_FRAGMENTS = (
    *'ab,,""\\\t #;\'',
    "ã",
    "ã",
    "😡",
    "\u00a0",
    "\ufeff",
    "\x00",
    "\u2028",
    "NA",
)
LINE_BREAKS = ("\n", "\n", "\r\n", "\r")


def make_fuzzed_rows(
    num_rows: int, fragments=TEXT_FRAGMENTS + LINE_BREAKS
) -> list[tuple]:
    rng = random.Random(num_rows)

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.choice((0, 1, 1, 2, 3, 8, 150))))

    return [(row_id, make_text(), make_text()) for row_id in range(num_rows)]


def nullify_missing_values(
    rows: list[tuple], missing_tokens=MISSING_TOKENS
) -> list[tuple]:
    return [
        tuple(None if value in ("", *missing_tokens) else value for value in row)
        for row in rows
    ]


def write_with_python(path: Path, rows, line_end="\n", encoding="utf-8") -> str:
    """Write the header and rows using Python's csv module, with the column order reversed."""
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(row[::-1] for row in [list(SCHEMA.types), *rows])
    return str(path)


def block_size_conf(block_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_preserves_arbitrary_text(spark, tmp_path, line_end, encoding):
    rows = [*make_fuzzed_rows(2000), (-1, "x" * 2_000_000, "fim")]
    path = write_with_python(tmp_path / "t.csv", rows, line_end, encoding)
    assert collect_rows(read_csv(spark, path, SCHEMA)) == nullify_missing_values(rows)


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
@pytest.mark.parametrize("count, block", [(60, 61), (3000, 10_000)])
def test_large_multiline_file_is_split_across_tasks(
    spark, tmp_path, line_end, encoding, count, block
):
    rows = make_fuzzed_rows(count)
    write_with_python(tmp_path / "large.csv", rows[5:], line_end, encoding)
    write_with_python(tmp_path / "small.csv", rows[:5], line_end, encoding)
    with settings(spark, block_size_conf(block)):
        df = read_csv(spark, str(tmp_path), SCHEMA)
        assert "FileScan text" in get_physical_plan(df)
        assert_same_rows(collect_rows(df), nullify_missing_values(rows))


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_large_file_with_single_line_records_is_split_without_shuffle(
    spark, tmp_path, line_end, encoding
):
    rows = make_fuzzed_rows(1000, TEXT_FRAGMENTS)
    path = write_with_python(tmp_path / "t.csv", rows, line_end, encoding)
    with settings(spark, block_size_conf(10_000)):
        df = read_csv(spark, path, SCHEMA)
        assert df.rdd.getNumPartitions() > 4
        assert "Exchange" not in get_physical_plan(df)
        assert_same_rows(collect_rows(df), nullify_missing_values(rows))


# Pairs of (raw CSV record, expected row). None means the record is skipped.
IRREGULAR_RECORDS = [
    ('1,TV 42" quebrada,fim', (1, 'TV 42" quebrada', "fim")),
    ('2,tela,de 5"', (2, "tela", 'de 5"')),
    ('3,"a\r\nb","c\nd"', (3, "a\r\nb", "c\nd")),
    ('4,de 5","e\r\n\r\n""f"",\ng\r"', (4, 'de 5"', 'e\r\n\r\n"f",\ng\r')),
    ("5,curto", (5, "curto", None)),
    ("6", (6, None, None)),
    ('7,"a, b,\nc, d"', (7, "a, b,\nc, d", None)),
    ("8, a , b ", (8, " a ", " b ")),
    (",", (None, None, None)),
    ("", None),
    ("  ", None),
]


@pytest.mark.parametrize("with_breaks", [True, False])
@pytest.mark.parametrize(
    "changes", [{}, block_size_conf(97)], ids=["whole", "in blocks"]
)
def test_irregular_records_parse_consistently_across_block_sizes(
    spark, tmp_path, changes, with_breaks
):
    records = [
        record for record in IRREGULAR_RECORDS if with_breaks or "\n" not in record[0]
    ] * 12
    line_ends = random.Random(0).choices(("\n", "\r\n"), k=len(records))
    body = "".join(
        text + line_end for (text, _), line_end in zip(records, line_ends)
    ).encode()
    (tmp_path / "a.csv").write_bytes(b"id,title,text\n" + body)
    (tmp_path / "b.csv").write_bytes(b"id,title,text\r\n" + body)
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"id,title,text\n" + body, compresslevel=0)
    )
    with settings(spark, changes):
        df = read_csv(spark, str(tmp_path), SCHEMA)
        assert ("FileScan text" in get_physical_plan(df)) == bool(changes)
        assert_same_rows(collect_rows(df), 3 * [row for _, row in records if row])
        assert df.count() == 3 * sum(row is not None for _, row in records)


def test_large_compressed_file_is_read_without_splitting(spark, tmp_path):
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(b'id,title,text\n1,"a\nb",c\n'))
    with settings(spark, block_size_conf(8)):
        df = read_csv(spark, str(tmp_path), SCHEMA)
        assert "Exchange" not in get_physical_plan(df) and collect_rows(df) == [
            (1, "a\nb", "c")
        ]


def test_split_file_plan_has_single_scan(spark, tmp_path):
    path = write_with_python(tmp_path / "t.csv", make_fuzzed_rows(60))
    with settings(
        spark, {**block_size_conf(500), "spark.sql.adaptive.enabled": "false"}
    ):
        assert (
            get_physical_plan(read_csv(spark, path, SCHEMA)).count("FileScan text") == 1
        )


def test_long_header_is_read_in_full(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"x" * 70_000 + b",id,title,text\r\n")
    header = read_header(spark, str(tmp_path))
    assert (header.names[1:], header.line_end) == (list(SCHEMA.types), "\r\n")


def test_only_exact_missing_tokens_are_read_as_null(spark, tmp_path):
    rows = [(n, token, f" {token}") for n, token in enumerate(MISSING_TOKENS)]
    rows.append((None, "na", "007"))
    actual = collect_rows(
        read_csv(spark, write_with_python(tmp_path / "t.csv", rows), SCHEMA)
    )
    assert actual == [(n, None, text) for n, _, text in rows[:-1]] + [
        (None, "na", "007")
    ]


def test_reads_compressed_file_and_preserves_extra_columns(spark, tmp_path):
    path = tmp_path / "t.csv.gz"
    path.write_bytes(gzip.compress(b",text,a.b,id,title\n0,x,y,5.0,z\n"))
    df = read_csv(spark, str(path), SCHEMA)
    assert df.columns == ["id", "title", "text", "_unnamed", "a.b"]
    assert collect_rows(df) == [(5, "z", "x", "0", "y")]


def test_missing_column_or_file_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(InputError, match="no CSV file"):
        read_csv(spark, str(tmp_path), SCHEMA)
    (tmp_path / "t.csv").write_text("id,text\n1,x\n")
    with pytest.raises(InputError, match="required columns title"):
        read_csv(spark, str(tmp_path), SCHEMA)


@pytest.mark.parametrize("changes", [{}, block_size_conf(8)])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, changes):
    (tmp_path / "a.csv").write_text('id,title,text\n1,a,"b\nc"\n')
    (tmp_path / "b.csv").write_text("id,text,title\n2,b,a\n")
    with settings(spark, changes), pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize("changes", [{}, block_size_conf(8)])
def test_rejects_record_with_more_fields_than_header(spark, tmp_path, changes):
    (tmp_path / "t.csv").write_text(
        'id,title,text\n\n1,a,"b\nc"\n2,bom, mas caro,fim\n'
    )
    with settings(spark, changes), pytest.raises(
        Exception, match="more fields than the header"
    ):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_write_preserves_arbitrary_text(spark, tmp_path):
    rows = make_fuzzed_rows(2000)
    write_csv(spark.createDataFrame(rows, SCHEMA.ddl), str(tmp_path / "t"), "test")
    actual = []
    for part_file in (tmp_path / "t").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["\ufeffid", "title", "text"]
        actual += [(int(row_id), title, text) for row_id, title, text in records]
    assert sorted(actual) == rows


def test_single_file_preserves_order_and_avoids_scientific_notation(spark, tmp_path):
    rows = [(1e21, "a"), (16008872.12, " b "), (0.5, "ç"), (1.25e-7, None), (None, "e")]
    df = spark.createDataFrame(rows, "value double, label string").repartition(3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_single_csv_files(
            spark, {"a": df.orderBy("value", ascending=False)}, str(tmp_path / "t")
        )
    (file,) = (tmp_path / "t").glob("*.csv")
    assert file.read_text(encoding="utf-8-sig").split("\n") == [
        "value,label",
        "1000000000000000000000.0,a",
        "16008872.12, b ",
        "0.5,ç",
        "0.000000125,",
        ",e",
        "",
    ]


def test_empty_dataframe_is_written_with_header(spark, tmp_path):
    write_single_csv_files(
        spark, {"a": spark.createDataFrame([], SCHEMA.ddl)}, str(tmp_path / "t")
    )
    (file,) = (tmp_path / "t").glob("*.csv")
    assert file.read_bytes() == b"\xef\xbb\xbfid,title,text\n"


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.xlsx").write_text("kept")
    for path in (tmp_path, tmp_path / "budget.xlsx"):
        with pytest.raises(FileExistsError, match="budget.xlsx"):
            write_csv(spark.range(1), str(path), "test")
    assert (tmp_path / "budget.xlsx").read_text() == "kept"


def test_files_are_replaced_only_after_all_writes_succeed(spark, tmp_path):
    def read_output_files() -> dict[str, str]:
        return {
            file.name: file.read_text("utf-8-sig") for file in tmp_path.glob("[!.]*")
        }

    write_single_csv_files(
        spark, {"a": spark.range(1), "b": spark.range(1)}, str(tmp_path)
    )
    failing_df = spark.range(1).selectExpr("raise_error('out of order') AS id")
    with pytest.raises(Exception, match="out of order"):
        write_single_csv_files(
            spark, {"a": spark.range(2), "b": failing_df}, str(tmp_path)
        )
    assert read_output_files() == {"a.csv": "id\n0\n", "b.csv": "id\n0\n"}

    write_single_csv_files(spark, {"a": spark.range(2)}, f"{tmp_path}/")
    assert read_output_files() == {"a.csv": "id\n0\n1\n", "b.csv": "id\n0\n"}


def test_directory_with_only_hidden_files_is_not_treated_as_empty(spark, tmp_path):
    (tmp_path / ".settings").write_text("kept")
    with pytest.raises(FileExistsError, match=".settings"):
        write_csv(spark.range(1), str(tmp_path), "test")
    assert (tmp_path / ".settings").read_text() == "kept"
