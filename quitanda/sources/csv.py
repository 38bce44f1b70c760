"""Read and write spreadsheet-style CSV: UTF-8, header row, comma delimiter, doubled quotes."""

from __future__ import annotations

import codecs
import csv
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from quitanda.functions import named
from quitanda.schemas import InputError, TableSchema
from quitanda.session import run_concurrently
from quitanda.sources import csv_records, files

# Tokens that represent a missing value in spreadsheet and DataFrame exports.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

DIALECT = {
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BYTE_ORDER_MARK = "\ufeff"
_DEFAULT_HEADER_BYTES = 4096
# The column where Spark stores the raw text of records with too few or too many fields.
_CORRUPT_RECORD_COLUMN = "_odd_record"
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'
# The parser splits records on LF, so CRLF leaves a trailing CR in an unquoted last field.
_STRIP_CARRIAGE_RETURN_SQL = r"""
    IF({is_last} AND endswith({field}, '\r')
        AND NOT (contains({field}, ',') OR contains({field}, '\n')),
        left({field}, length({field}) - 1), {field})
"""
# Enough optional digits for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


@dataclass(frozen=True)
class Header:
    """The header line of a CSV file."""

    line: str
    line_end: str
    has_mark: bool

    @property
    def names(self) -> list[str]:
        """The column names, in file order."""
        return next(csv.reader([self.line]))


def read_header(spark: SparkSession, path: str) -> Header:
    """Read the header of a CSV file, directory or glob, and validate that all files share it."""
    paths = list(files.iter_data_files(spark, path))
    if not paths:
        raise InputError(f"There is no CSV file at {path}")
    expected = _read_file_header(spark, paths[0])
    with ThreadPoolExecutor() as pool:
        for file, header in zip(
            paths[1:], pool.map(partial(_read_file_header, spark), paths[1:])
        ):
            if (header.line, header.line_end[-1]) != (
                expected.line,
                expected.line_end[-1],
            ):
                raise InputError(f"{file} has another header than {paths[0]}")
    return expected


def _read_file_header(spark: SparkSession, file: str) -> Header:
    for size in (_DEFAULT_HEADER_BYTES * 16**attempt for attempt in count()):
        match = re.match(
            rb"([^\r\n]*)(\r\n|\n|\r)?", files.read_first_bytes(spark, file, size)
        )
        if match.end() < size:
            break
    line, line_end = match.groups(b"\n")
    return Header(
        line.decode("utf-8-sig"), line_end.decode(), line.startswith(codecs.BOM_UTF8)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    *,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    in_order: bool = False,
) -> DataFrame:
    """Read CSV into a typed DataFrame, matching schema columns by header name.

    Schema columns come first, followed by any extra columns as strings. Empty fields,
    ``missing_tokens`` and omitted trailing fields become null; all other text is preserved. LF and
    CRLF line endings may be mixed within a file, and quotes inside unquoted fields are literal.
    To support mixed line endings, a trailing CR is stripped from a record's last value, unless
    that value spans lines or contains a comma.

    A missing file, missing required column or header mismatch raises ``InputError`` immediately.
    An unparseable number or a record with too many fields fails the job at execution time, rather
    than producing incorrect results.

    Oversized files are split across tasks to avoid stragglers, which changes only the row order.
    Use ``in_order`` for small files whose row order matters.
    """
    header = read_header(spark, path)
    schema.require(header.names, path)
    oversized_filter = (
        None if in_order else csv_records.build_oversized_file_filter(spark, path)
    )
    fields_df = _clean_records(_read_fields(spark, path, header, oversized_filter))
    # DataFrame exports often start with an unnamed index column.
    fields_df = fields_df.toDF(*(name or "_unnamed" for name in header.names))
    schema_columns = [name for name in schema.types if name in fields_df.columns]
    extra_columns = [name for name in fields_df.columns if name not in schema.types]
    dtypes = {
        name: schema.types.get(name, "string")
        for name in schema_columns + extra_columns
    }
    null_tokens = F.lit(["", *missing_tokens])
    return fields_df.select(
        [_typed(name, dtype, null_tokens) for name, dtype in dtypes.items()]
    )


def _read_fields(
    spark: SparkSession, path: str, header: Header, oversized_filter: Column | None
) -> DataFrame:
    string_schema = TableSchema(
        dict.fromkeys([*header.names, _CORRUPT_RECORD_COLUMN], "string")
    ).ddl
    options = {
        **DIALECT,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    line_end = header.line_end[-1]
    reader = spark.read.options(
        **options, header=True, multiLine=True, lineSep=line_end
    )
    unsplit_df = reader.csv(path, string_schema)
    if oversized_filter is None:
        return unsplit_df
    records_df = csv_records.read_records(
        spark, path, oversized_filter, header.line, line_end
    )
    split_df = records_df.select(
        F.inline(F.array(F.from_csv("text", string_schema, options)))
    )
    return split_df.union(unsplit_df.where(~oversized_filter))


def _clean_records(fields_df: DataFrame) -> DataFrame:
    """Skip blank lines and line ends, and refuse records with more fields than the header has."""
    names = [f"field_{position}" for position in range(len(fields_df.columns) - 1)]
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    has_extra_fields = corrupt_record.rlike(rf"\A(?:{_FIELD_PATTERN},){{{len(names)}}}")
    message = F.concat(
        F.lit("A record has more fields than the header: "), corrupt_record
    )
    is_blank = ~F.concat_ws("", names[0], corrupt_record).rlike(r"[^ \t\r\n]")
    is_valid = F.when(corrupt_record.isNull(), True).when(
        has_extra_fields, F.raise_error(message)
    )
    records_df = fields_df.toDF(*names, _CORRUPT_RECORD_COLUMN).where(
        is_valid.otherwise(~is_blank)
    )
    is_last_exprs = [
        *(
            f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL AND {next_name} IS NULL"
            for next_name in names[1:]
        ),
        "TRUE",
    ]
    field_exprs = (
        _STRIP_CARRIAGE_RETURN_SQL.format(field=name, is_last=is_last)
        for name, is_last in zip(names, is_last_exprs)
    )
    return records_df.selectExpr(*field_exprs)


def _typed(name: str, dtype: str, null_tokens: Column) -> Column:
    text = named(name)
    value = text
    if dtype != "string":
        casts = [text.try_cast(dtype)]
        if dtype in ("int", "bigint"):
            # Exports write integers as floats (5.0) when the column contains a missing value.
            casts.append(F.regexp_replace(text, r"\.0*$", "").try_cast(dtype))
        message = F.concat(
            F.lit(f"Column {name} holds a value that is no {dtype}: "), text
        )
        value = F.coalesce(*casts, F.raise_error(message))
    return F.when(~F.array_contains(null_tokens, text), value).alias(name)


def write_csv(df: DataFrame, path: str, job: str) -> None:
    """Write a DataFrame of any size to a CSV directory, overwriting only ``job``'s own output.

    For spreadsheet compatibility, each file starts with a byte-order mark and a header, and numbers
    are written without scientific notation.
    """
    files.claim_output_path(df.sparkSession, path, job)
    _make_csv_writer(df).csv(path, mode="overwrite")


def write_single_csv_files(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each small table to a single file, ``output_dir/NAME.csv``, preserving row order.

    Uses the same format as ``write_csv``, but one task writes each file, so this is intended for
    reports. All files are staged before any is published, so a failed write leaves the existing
    files intact.
    """

    def stage_csv(df: DataFrame, path: str) -> str:
        indexed_df = df.withColumn("_position", F.monotonically_increasing_id())
        sorted_df = (
            indexed_df.repartition(1)
            .sortWithinPartitions("_position")
            .drop("_position")
        )
        _make_csv_writer(sorted_df).option("maxRecordsPerFile", 0).csv(path)
        (part_file,) = files.list_folder(spark, path)
        return f"{path}/{part_file}"

    with files.draft_folder(spark, output_dir) as staging_dir:
        writes = {
            name: partial(stage_csv, df, f"{staging_dir}/{name}")
            for name, df in tables.items()
        }
        renames = {
            name: partial(files.publish_file, spark, file, f"{output_dir}/{name}.csv")
            for name, file in run_concurrently(spark, writes).items()
        }
        run_concurrently(spark, renames)


def _make_csv_writer(df: DataFrame) -> DataFrameWriter:
    formatted_df = df.select([_format_column(name, dtype) for name, dtype in df.dtypes])
    with_bom_df = formatted_df.toDF(_BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    return with_bom_df.write.options(**DIALECT, header=True, lineSep="\n")


def _format_column(name: str, dtype: str) -> Column:
    text = named(name).cast("string")
    if dtype not in ("double", "float"):
        return text
    plain_decimal = F.call_function(
        "format_number", text.cast("double"), F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return F.when(text.contains("E"), plain_decimal).otherwise(text)
