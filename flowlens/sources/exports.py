"""File exports for download: the verdict-history CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import iso_text

EXPORT_COLUMNS = ["captured_at", "src_ip", "dst_ip", "sport", "dport", "protocol_type",
                  "service", "flag", "prediction", "verdict"]
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                "nullValue": "", "emptyValue": '""', "lineSep": "\n",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# When reading, a field without text is null and a quoted empty one is empty text; the stand-in for
# null must differ from both.
_READ_OPTIONS = {"nullValue": "\u0001", "emptyValue": "", "multiLine": "true"}


def write_history_csv(rows: DataFrame, path: str) -> None:
    """Write verdict rows as one UTF-8 CSV file with a header, newest first.

    The input is a bounded history window (the dashboard's newest rows), so
    gathering it into a single file is safe.  Times are ISO-8601 UTC text with
    six fraction digits; nulls are empty fields; fields holding a comma, quote
    or line break are quoted with inner quotes doubled.  An existing ``path`` is
    never replaced."""
    text = rows.select(
        *[iso_text(F.col(c)).alias(c) if c == "captured_at" else F.col(c).cast("string").alias(c)
          for c in EXPORT_COLUMNS],
        F.col("captured_at").alias("_t"), F.col("line_id").alias("_id"))
    ordered = (text.repartition(1)
               .sortWithinPartitions(F.col("_t").desc_nulls_last(), F.col("_id").desc())
               .drop("_t", "_id"))
    ordered.write.options(**_CSV_OPTIONS).csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported history CSV back as text columns, in file order."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    return (spark.read.schema(schema).options(**_CSV_OPTIONS | _READ_OPTIONS)
            .csv(path))
