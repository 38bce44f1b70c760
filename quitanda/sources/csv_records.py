"""Read large CSV files with multiline quoted fields in parallel.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside a quoted field. However, each line's final quote state can be computed for
both initial states. This module reads the file as blocks of plain text lines, then uses a small
table of per-block quote state transitions to reassemble the records in each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quitanda.operators.joins import is_broadcastable
from quitanda.session import get_conf_bytes

# Match complete fields, then an unclosed quoted field. Only a leading quote opens a quoted field.
_OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_FIELD_PATTERN}\z'
)

# These compression formats are not splittable: they must be decompressed from the start.
_UNSPLITTABLE_FILE_PATTERN = r"\.(?:gz|gzip|deflate|lz4|snappy|zst|zstd)$"


def build_oversized_file_filter(spark: SparkSession, path: str) -> Column | None:
    """Return a filter for splittable files large enough to cause stragglers, if any, else None."""
    files_df = spark.read.format("binaryFile").load(path)
    if is_broadcastable(files_df):
        return None
    is_splittable = ~F.col("_metadata.file_name").rlike(_UNSPLITTABLE_FILE_PATTERN)
    size = F.col("_metadata.file_size")
    max_size, total_size = files_df.agg(
        F.max(F.when(is_splittable, size)), F.sum(size)
    ).first()
    max_partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    threshold = max(
        max_partition_bytes, 2 * total_size // spark.sparkContext.defaultParallelism
    )
    return is_splittable & (size > threshold) if (max_size or 0) > threshold else None


def read_records(
    spark: SparkSession, path: str, file_filter: Column, header: str, line_end: str
) -> DataFrame:
    """Return the ``text`` of each record in the matching files, without headers or blank lines."""
    lines_df = spark.read.text(path, lineSep=line_end).where(file_filter)
    lines_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("text"),
    )
    if _has_single_line_records(lines_df, header):
        records_df = lines_df.where((F.col("block") > 0) | ~_matches_header(header))
    else:
        records_df = _merge_multiline_records(lines_df, line_end)
    return records_df.select("text").where(F.col("text").rlike(r"[^ \t\r]"))


def _matches_header(header: str) -> Column:
    return F.col("text").isin(header, f"{header}\r")


def _ends_in_quotes(starts_in_quotes: bool) -> Column:
    """Return 1 if the line ends inside a quoted field given its initial quote state, else 0."""
    text = F.concat(F.lit('"'), "text") if starts_in_quotes else F.col("text")
    has_quote = F.col("text").contains('"')
    return (
        F.when(has_quote, text.rlike(_ENDS_IN_QUOTES_PATTERN))
        .otherwise(starts_in_quotes)
        .cast("int")
    )


def _has_single_line_records(lines_df: DataFrame, header: str) -> bool:
    """Check that no record spans lines and each file's first block has one header, on line 1."""
    first_block_position = F.when(F.col("block") == 0, F.col("position"))
    header_position = F.when(_matches_header(header), first_block_position)
    is_simple = (F.max(_ends_in_quotes(False)) == 0) & F.max(
        header_position
    ).eqNullSafe(F.min(first_block_position))
    return (
        lines_df.groupBy("file")
        .agg(is_simple.alias("simple"))
        .where("NOT simple")
        .isEmpty()
    )


def _cumulative_quote_state(window: WindowSpec) -> dict[str, Column]:
    """Compose the quote state transitions up to the current row into a single transition.

    A transition ends inside a quoted field if ``base + flips`` is odd. If ``base`` is null, the
    initial state is used instead.
    """
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = F.sum("flips").over(window)
    base = F.last(F.col("base") + F.col("flips") + flips, ignorenulls=True).over(window)
    return {"all_flips": flips, "last_base": base}


def _compute_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute the initial quote state of each block.

    ``starts_inside`` flags blocks that start inside a quoted field, and ``began`` is the block
    where that record started.
    """
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.max("all_flips").alias("flips"),
        F.max_by("last_base", "position").alias("base"),
        F.min("from_inside").alias("never_closes"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    ends_in_quotes = (F.coalesce("last_base", F.lit(0)) + F.col("all_flips")) % 2
    blocks_df = blocks_df.withColumns(_cumulative_quote_state(file_window))
    blocks_df = blocks_df.withColumn(
        "starts_inside", F.lag(ends_in_quotes, 1, 0).over(file_window)
    )
    # A block with no record boundary only continues the previous block's record.
    boundary_block = F.when(
        F.col("starts_inside") * F.col("never_closes") == 0, F.col("block")
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return blocks_df.select(
        "file",
        "block",
        "starts_inside",
        F.max(boundary_block).over(preceding_window).alias("began"),
    )


def _merge_multiline_records(lines_df: DataFrame, line_end: str) -> DataFrame:
    block_window = Window.partitionBy("file", "block").orderBy("position")
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    # All downstream steps reuse this shuffle, so the files are scanned only once.
    lines_df = (
        lines_df.repartition("file", "block")
        .withColumns(
            {
                "from_outside": _ends_in_quotes(False),
                "from_inside": _ends_in_quotes(True),
            }
        )
        .withColumns(
            {
                "flips": from_outside * (1 - from_inside),
                "base": F.when(from_outside == from_inside, from_inside),
            }
        )
        .withColumns(_cumulative_quote_state(block_window))
    )
    ends_record = (
        1 - (F.coalesce("last_base", "starts_inside") + F.col("all_flips")) % 2
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_continuation = (
        F.coalesce(1 - F.lag("ends_record").over(block_window), "starts_inside") == 1
    )
    # The state table has only one row per block, so it is small enough to broadcast.
    annotated_df = (
        lines_df.join(F.broadcast(_compute_block_states(lines_df)), ["file", "block"])
        .withColumn("ends_record", ends_record)
        .withColumns(
            {
                "is_piece": is_continuation | (F.col("ends_record") == 0),
                "record": F.sum("ends_record").over(block_window)
                - F.col("ends_record"),
                "records": F.sum("ends_record").over(full_block_window),
            }
        )
    )
    data_lines_df = annotated_df.where((F.col("block") > 0) | (F.col("record") > 0))

    # All fragments of a record that spans blocks get a null index, so they are grouped together.
    started_in_prior_block = (F.col("record") == 0) & (F.col("starts_inside") == 1)
    record_index = F.when(
        ~started_in_prior_block & (F.col("record") < F.col("records")), F.col("record")
    )
    fragments = F.sort_array(F.collect_list(F.struct("block", "position", "text")))[
        "text"
    ]
    merged_df = (
        data_lines_df.where("is_piece")
        .groupBy(
            "file",
            F.when(started_in_prior_block, F.col("began")).otherwise(F.col("block")),
            record_index,
        )
        .agg(F.array_join(fragments, line_end).alias("text"))
    )
    return (
        data_lines_df.where("NOT is_piece")
        .select("text")
        .unionByName(merged_df.select("text"))
    )
