"""Labelled connection records: 43-field headerless CSV text.

Lines are parsed as CSV (commas split fields, a double-quoted field loses its
quotes and may hold commas) against an explicit 43-column layout.  Lines that
do not fit the layout go to a reject table instead of reaching training with
half-read fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import binary_label, with_parsed
from flowlens.schemas import CONNECTION_COLUMNS, CONNECTION_FIELD_COUNT, CONTENT_FEATURES, HISTORY_FEATURES

# Positions of the connection layout.
TEXT_FIELDS = {1: "protocol_type", 2: "service", 3: "flag", 41: "raw_label"}
DOUBLE_FIELDS = {0: "duration", 4: "src_bytes", 5: "dst_bytes"}
INTEGER_FIELDS = {6: "land", 7: "wrong_fragment", 8: "urgent", 42: "difficulty"}
NUMERIC_POSITIONS = [0, *range(4, 41)]
FURTHER_FIELDS = dict(enumerate(CONTENT_FEATURES + HISTORY_FEATURES, 9))

_SEPARATOR = "\u0001"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMBERS = f"^(?:{_NUMBER}(?:{_SEPARATOR}{_NUMBER})*)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_CSV_SCHEMA = ", ".join(f"_{i} string" for i in range(CONNECTION_FIELD_COUNT)) + ", _corrupt string"
_FURTHER_SCHEMA = ", ".join(f"{FURTHER_FIELDS[i]} double" if i in FURTHER_FIELDS else f"_{i} string"
                            for i in range(CONNECTION_FIELD_COUNT))
_FURTHER_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_CSV_OPTIONS = {**_FURTHER_OPTIONS, "columnNameOfCorruptRecord": "_corrupt"}


def field_count(line: Column) -> Column:
    """Number of CSV fields of a line: commas inside quotes do not count."""
    return F.length(F.regexp_replace(F.regexp_replace(line, '"[^"]*"', ""), "[^,]", "")) + 1


def classify_connection_lines(lines: DataFrame) -> DataFrame:
    """Tag connection lines ``empty``, ``field_count``, ``bad_value`` or ``valid``
    and parse the typed fields.  Input: ``line_id``, ``source_file``, ``line``.

    A value is bad when a numeric field is no number, when an integer field is none or does
    not fit, or when a quote is left open."""
    df = with_parsed(lines, F.from_csv(F.col("line"), _CSV_SCHEMA, _CSV_OPTIONS), "_v")
    value = lambda i: F.nullif(F.col(f"_v._{i}"), F.lit(""))
    # The checks are steps of their own: all in one make a function too long for the JVM to compile, which
    # then takes three times as long.
    df = with_parsed(df, F.concat_ws(_SEPARATOR, *[value(i) for i in NUMERIC_POSITIONS]), "_numbers")
    no_integer = F.lit(False)
    for i in INTEGER_FIELDS:
        no_integer |= F.coalesce(~value(i).rlike(_INTEGER), F.lit(False)) | (
            value(i).isNotNull() & value(i).try_cast("int").isNull())
    df = with_parsed(df, no_integer, "_no_integer")
    bad = F.col("_v._corrupt").isNotNull() | ~F.col("_numbers").rlike(_NUMBERS) | F.col("_no_integer")
    n = field_count(F.col("line"))
    empty = F.coalesce(F.col("line") == F.lit(""), F.lit(True))
    status = (F.when(empty, F.lit("empty"))
              .when(~bad, F.lit("valid"))
              .when(n != CONNECTION_FIELD_COUNT, F.lit("field_count"))
              .otherwise(F.lit("bad_value")))
    typed = ([value(i).alias(name) for i, name in TEXT_FIELDS.items()]
             + [value(i).try_cast("double").alias(name) for i, name in DOUBLE_FIELDS.items()]
             + [value(i).try_cast("int").alias(name) for i, name in INTEGER_FIELDS.items()])
    return df.select("line_id", "source_file", "line", n.cast("int").alias("fields"),
                     status.alias("status"), *typed)


def parse_connections(lines: DataFrame, source_file: str | None = "train",
                      normal_value: str = "normal", further: list[str] | None = None) -> DataFrame:
    """Valid records of one file (``None``: all files) with the nine basic
    features, the raw label and the binary label (0 only for exactly ``normal``).

    ``further`` names features of the fields beyond these that are wanted too."""
    if source_file is not None:
        lines = lines.filter(F.col("source_file") == source_file)
    c = classify_connection_lines(lines).filter(F.col("status") == "valid")
    c = c.withColumn("label", binary_label(F.col("raw_label"), normal_value))
    if not further:
        return c.select(*CONNECTION_COLUMNS)
    numbers = F.from_csv(F.col("line"), _FURTHER_SCHEMA, _FURTHER_OPTIONS)
    return with_parsed(c, numbers, "_numbers").select(*CONNECTION_COLUMNS, *[f"_numbers.{name}" for name in further])


def connection_rejects(lines: DataFrame) -> DataFrame:
    """Non-empty lines that do not fit the layout, with the field count and reason."""
    return (classify_connection_lines(lines)
            .filter(F.col("status").isin("field_count", "bad_value"))
            .select("line_id", "source_file", "fields", F.col("status").alias("reason"), "line"))


def read_connection_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("line_id", "source_file", "line")


def read_connection_text(spark: SparkSession, path: str, source_file: str = "train") -> DataFrame:
    """Raw headerless connection CSV files as (line_id, source_file, line).

    Line ids follow file order: Spark's monotonically increasing id (the scan
    partition in the upper bits, the position within it below), so they are
    unique and stable for the same files and the same split size.  Lines are
    kept as text, so the 43-field validation above applies unchanged."""
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.lit(source_file).alias("source_file"), F.col("value").alias("line")))
