"""Strict parsing of CSV order exports.

Spark's CSV reader is permissive: it accepts ``1,200``, ``+5`` and unclosed quotes, and does not track line numbers.
Monetary values must not be coerced, and senders need to know which line to fix. So exports are read as numbered
lines, and each line is validated against RFC 4180 and the declared schema with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    locate,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType

from marginlens.functions.rules import first_match
from marginlens.operators.joins import look_up
from marginlens.operators.staging import materialize
from marginlens.sources.filesystem import Folder
from marginlens.sources.schemas import ORDER_RECORD_SCHEMA, RECORD_COLUMNS
from marginlens.sources.tables import READ_ALL_FILES_OPTIONS

# A quoted or unquoted field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# The accepted text format for each data type.
TYPE_PATTERNS = {
    LongType: r"^-?[0-9]+\z",
    IntegerType: r"^-?[0-9]+\z",
    DecimalType: r"^-?[0-9]+(\.[0-9]+)?\z",
    DateType: r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
TEXT_WITH_FILE_METADATA = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS block",
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
)

# Headers and empty lines are skipped, not rejected.
IS_DATA_LINE = "line_no <> 1 AND line IS DISTINCT FROM ''"


@dataclass(frozen=True)
class CsvFolder:
    """The CSV exports under ``path``. Files are identified by relative path, optionally transformed by ``naming``.

    As everywhere in Spark, files and directories whose names start with ``_`` or ``.`` are hidden and ignored.
    Senders can upload under such a name and rename the file when it is complete.
    """

    spark: SparkSession
    path: str
    naming: Callable[[Column], Column] | None = None

    def read(self) -> DataFrame:
        """Read and parse the lines of all files."""
        text_df = self.spark.read.options(**TEXT_OPTIONS).text(self.path)
        return self.parse(text_df.selectExpr(*TEXT_WITH_FILE_METADATA))

    def stream(self, **options: str | int) -> DataFrame:
        """Stream the raw lines of arriving files, for :meth:`parse`. ``options`` are passed to the file source."""
        text_df = self.spark.readStream.options(
            **TEXT_OPTIONS, **READ_ALL_FILES_OPTIONS, **options
        ).text(self.path)
        return text_df.selectExpr(*TEXT_WITH_FILE_METADATA)

    def parse(self, text_df: DataFrame) -> DataFrame:
        """Parse whole files like :func:`parse_csv_lines` and materialize them. Only rejected lines keep their raw text.

        A large file is read in blocks by many tasks and is never shuffled into one partition: per-block line counts
        give each block its starting line number. This requires scanning the files only once, because Spark splits
        them differently when the number of executors changes.
        """
        parsed_df = _parse_record_columns(
            text_df.withColumn("serial", monotonically_increasing_id())
        )
        parsed_df = materialize(
            parsed_df.withColumn("line", when(isnotnull("reason"), col("line")))
        )

        block_stats_df = parsed_df.groupBy("path", "block").agg(
            F.min("serial").alias("first"), count("*").alias("lines")
        )
        preceding_lines = F.sum("lines").over(
            Window.partitionBy("path").orderBy("block")
        ) - col("lines")
        offsets_df = block_stats_df.select(
            "path",
            "block",
            self._file_name(),
            (preceding_lines + 1 - col("first")).alias("shift"),
        )
        numbered_df = look_up(
            parsed_df, materialize(offsets_df), ["path", "block"]
        ).selectExpr(
            "file_name", "serial + shift AS line_no", "line", *RECORD_COLUMNS, "reason"
        )
        return numbered_df.filter(IS_DATA_LINE)

    def _file_name(self) -> Column:
        path = url_decode(replace(col("path"), lit("+"), lit("%2B")))
        root = Folder(self.spark, self.path).uri_path()
        relative_path = substr(path, locate(root, path) + len(root))
        return (self.naming(relative_path) if self.naming else relative_path).alias(
            "file_name"
        )


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns, skipping headers (line 1) and empty lines.

    Returns ``file_name``, ``line_no``, ``line``, the record columns and ``reason``. The reason is null for a valid
    line, ``shape`` if it does not have 14 well-formed fields, and otherwise the first column that fails to parse.
    """
    return _parse_record_columns(lines_df.filter(IS_DATA_LINE))


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the order records from lines that parsed successfully."""
    return parsed_df.filter(col("reason").isNull()).select(*RECORD_COLUMNS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def _parse_record_columns(lines_df: DataFrame) -> DataFrame:
    # A generator prevents the optimizer from inlining the split into every downstream filter.
    split_df = lines_df.withColumn(
        "cells", explode(array(_split_csv_line(col("line"))))
    )

    typed_columns = {}
    error_conditions = {"shape": ~array_size("cells").eqNullSafe(len(RECORD_COLUMNS))}
    for index, field in enumerate(ORDER_RECORD_SCHEMA):
        raw_value = get("cells", index)
        pattern = TYPE_PATTERNS.get(type(field.dataType))
        if pattern is None:
            typed_columns[field.name] = when(raw_value != "", raw_value)
        else:
            typed_columns[field.name] = when(
                raw_value.rlike(pattern), raw_value.try_cast(field.dataType)
            )
            error_conditions[field.name] = isnull(field.name) & (raw_value != "")
    return split_df.withColumns(typed_columns).select(
        *lines_df.columns,
        *RECORD_COLUMNS,
        first_match(error_conditions).alias("reason"),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    terminated_line = concat(line, lit(","))
    unquoted_fields = transform(
        regexp_extract_all(terminated_line, lit(FIELD_PATTERN)), _unquote_cell
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"^(?:{FIELD_PATTERN})++\z"), unquoted_fields
    )


def _unquote_cell(cell: Column) -> Column:
    unescaped = replace(substring(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unescaped).otherwise(cell)
