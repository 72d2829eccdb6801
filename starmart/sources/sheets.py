"""Read and write sales sheets: UTF-8 CSV with a header, RFC 4180 quoting and one record per line.

Spark's CSV parser tolerates stray quotes and could accept a malformed record. Lines are therefore
read as text and validated against a strict grammar before being parsed with the declared schema.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starmart.errors import raise_on_violations
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    materialize_for_size_estimate,
)
from starmart.schema import BRONZE, SHEET_COLUMNS
from starmart.session import temporary_settings
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize

LINES_PER_CHUNK = 50_000

# Possessive quantifiers prevent backtracking, keeping match time linear in the line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SHEET_COLUMNS) - 1}}}\z"
)
# Set the parser's second escape character (NUL by default) to one that cannot occur in a line.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\n", "nullValue": r"\N"}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_HEADER_LINE = 1
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Hidden files and directories used for writer metadata and incomplete uploads.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.DS_Store|.*\.(crc|tmp)"
)


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read files recursively, returning each ``raw_line`` with its ``path`` and ``block`` offset.

    Pass ``spark.read`` or ``spark.readStream``. The CSV reader is unsuitable because it skips
    whitespace-only lines and treats the first remaining line as the header.
    """
    return reader.text(input_dir, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("raw_line"),
    )


def reject_hidden_sheets(spark: SparkSession, input_dir: str) -> None:
    """Raise ``ConstraintViolation`` for unexpected hidden paths, which Spark would skip."""
    root, glob_prefix, hidden_paths = Folder(spark, input_dir), "", []
    while root.count(f"{glob_prefix}*"):
        hidden_paths += root.matching(f"{glob_prefix}[_.]*")
        glob_prefix += "[!_.]*/"
    unexpected_paths = [
        path
        for path in hidden_paths
        if not _IGNORED_FILE_PATTERN.fullmatch(path.rpartition("/")[2])
    ]
    raise_on_violations({f"unreadable name {path}": 1 for path in unexpected_paths})


def fixed_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across scans in this context, even if the executor count changes."""
    config_key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(config_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return temporary_settings(spark, {config_key: min_partitions})


def summarize_sheets(lines: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``checksum``, ``data_lines`` count and header metadata per ``path``.

    A sheet is a single file or a ``sheet=<name>`` directory of files that each start with a header.
    """
    first_block_position = when(col("block") == 0, col("position"))
    is_non_empty = col("raw_line") != ""
    non_empty_header_count = min_by(is_non_empty, first_block_position).cast("bigint")
    return (
        _add_position(lines)
        .groupBy("path")
        .agg(
            F.sum(F.hash("raw_line")).alias("checksum"),
            (count_if(is_non_empty) - non_empty_header_count).alias("data_lines"),
            F.min(first_block_position).alias("header_position"),
            min_by(F.hash("raw_line"), first_block_position).alias("header_hash"),
        )
        .withColumn("file_name", _sheet_name(col("path")))
    )


def data_lines(lines: DataFrame, sheet_summaries: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines of the files in ``sheet_summaries``.

    Evaluate this and ``summarize_sheets`` in the same ``fixed_splits`` context. A header whose
    position changes between scans is treated as data, causing a mismatch in the loaded line count.
    """
    is_header = (col("position") == col("header_position")) & (
        F.hash("raw_line") == col("header_hash")
    )
    matched_lines = join_lookups(
        _add_position(lines), Lookup(sheet_summaries, ["path"], "inner")
    )
    return matched_lines.filter(~is_header & (col("raw_line") != ""))


def archive_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files recursively into rows of ``file_name``, ``line_no`` and ``raw_line``.

    File names are relative to ``input_dir``. Large files are read in parallel blocks, so a line's
    number is its position within its block plus the line count of the file's preceding blocks.
    """
    reject_hidden_sheets(spark, input_dir)
    root = re.sub(r"\A\w+:(//[^/]*)?", "", Folder(spark, input_dir).path)
    relative_path = regexp_replace(
        _percent_decode(col("_metadata.file_path")), rf"\A.*?\Q{root}\E/", ""
    )
    lines = materialize(
        spark.read.text(input_dir, recursiveFileLookup=True).select(
            relative_path.alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("raw_line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "block",
            (cumulative_lines - col("last_position")).alias("shift"),
        )
    )
    return join_lookups(
        lines,
        Lookup(materialize_for_size_estimate(block_offsets), ["file_name", "block"]),
    ).select("file_name", (col("position") + col("shift")).alias("line_no"), "raw_line")


def is_data_line() -> Column:
    """Return whether an archived line is neither a header nor empty."""
    return (col("line_no") != _HEADER_LINE) & (col("raw_line") != "")


def is_well_formed() -> Column:
    """Return whether ``raw_line`` has exactly 29 fields and no stray or unclosed quotes."""
    return col("raw_line").rlike(_RECORD_PATTERN)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with its 29 parsed string columns, dropping malformed lines."""
    return with_parsed_fields(lines.filter(is_well_formed()), col("raw_line")).drop(
        "raw_line"
    )


def with_parsed_fields(lines: DataFrame, line: Column) -> DataFrame:
    """Add the 29 string columns parsed from ``line``, which must be well formed or null."""
    # A generator keeps Catalyst from repeating the parse for each field that a filter references.
    fields = inline(array(from_csv(line, BRONZE.ddl, _CSV_OPTIONS)))
    # The parser strips a leading byte order mark from every line; restore it, as here it is data.
    first_column = SHEET_COLUMNS[0]
    value_with_bom = when(
        line.startswith(_BYTE_ORDER_MARK), substring_index(line, ",", 1)
    )
    return lines.select("*", fields).withColumn(
        first_column, coalesce(value_with_bom, first_column)
    )


def restore_sheets(
    archive: DataFrame,
    output_dir: str,
    subfolders: Sequence[str] = (),
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> None:
    """Write an archive of numbered lines back to sheets in a new directory.

    Large sheets are split into chunks so that no single task writes an entire sheet. Chunks without
    a header get the standard one. ``subfolders`` lists archive columns to partition the output by.
    """
    partition_columns = [*subfolders, "sheet", "chunk"]
    lines = archive.withColumns(
        {"sheet": col("file_name"), "chunk": floor(col("line_no") / lines_per_chunk)}
    )
    is_first = (
        row_number().over(Window.partitionBy(*partition_columns).orderBy("line_no"))
        == 1
    )
    needs_header = col("is_first") & (col("line_no") != _HEADER_LINE)
    header = when(needs_header, ",".join(SHEET_COLUMNS))
    (
        lines.withColumn("is_first", is_first)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, concat_ws("\n", header, "raw_line"))
        .write.partitionBy(*partition_columns)
        .text(output_dir)
    )


def _add_position(lines: DataFrame) -> DataFrame:
    return lines.withColumn("position", monotonically_increasing_id())


def _sheet_name(uri: Column) -> Column:
    partition = substring_index(substring_index(uri, "/sheet=", -1), "/", 1)
    return (
        when(~uri.contains("/sheet="), _percent_decode(substring_index(uri, "/", -1)))
        .when(partition == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(
            _percent_decode(_percent_decode(partition))
        )  # Encoded as a partition value, then as a URI.
    )


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs (form decoding turns them into spaces)."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
