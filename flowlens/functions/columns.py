"""Scalar column expressions: service names, state flags, labels and times.

All of them are native Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import ISO_READ_FORMAT, ISO_WRITE_FORMAT

# Well-known destination ports and the service name a flow on them gets.
SERVICE_PORTS = {
    20: "ftp_data", 21: "ftp", 22: "ssh", 23: "telnet", 25: "smtp", 53: "domain_u",
    80: "http", 110: "pop_3", 143: "imap4", 443: "http_443", 3306: "sql_net",
    8080: "http_8080",
}
# Ports at or above this are "private" when not listed; below it "other".
PRIVATE_PORT_FLOOR = 1024


def service_for_port(port: Column, ports: dict[int, str] | None = None) -> Column:
    """Service name of a destination port; ``private`` for unlisted ports of
    1024 and above, else ``other`` (also for a null port)."""
    mapping = SERVICE_PORTS if ports is None else ports
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    fallback = F.when(port >= PRIVATE_PORT_FLOOR, F.lit("private")).otherwise(F.lit("other"))
    return F.coalesce(F.try_element_at(table, port), fallback)


def state_flag(syn: Column, fin: Column, rst: Column, ack: Column) -> Column:
    """Connection state from TCP bit counts, first matching rule wins:
    REJ (reset of an unanswered SYN), RSTR (any other reset), SF (SYN, FIN and
    ACK seen), S0 (SYN without FIN), OTH (everything else, non-TCP included)."""
    return (F.when((rst > 0) & (syn > 0) & (ack == 0), F.lit("REJ"))
            .when(rst > 0, F.lit("RSTR"))
            .when((syn > 0) & (fin > 0) & (ack > 0), F.lit("SF"))
            .when((syn > 0) & (fin == 0), F.lit("S0"))
            .otherwise(F.lit("OTH")))


def land_flag(src_ip: Column, dst_ip: Column, sport: Column, dport: Column) -> Column:
    """1 when both endpoints are the same address and port, else 0."""
    return F.coalesce(((src_ip == dst_ip) & (sport == dport)).cast("int"), F.lit(0))


def binary_label(raw_label: Column, normal_value: str = "normal") -> Column:
    """0 only when the label text is exactly the normal value, else 1."""
    return F.when(raw_label == F.lit(normal_value), F.lit(0)).otherwise(F.lit(1))


def verdict_label(prediction: Column) -> Column:
    """``normal`` for 0, ``attack`` for 1, null for anything else."""
    return (F.when(prediction == 0, F.lit("normal"))
            .when(prediction == 1, F.lit("attack")))


def with_parsed(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` (typically a parsed JSON or CSV struct) as column ``name``,
    computed once per row.

    The value is produced by a one-element ``explode``.  A filter on anything
    derived from it then stays above the generator, instead of being pushed
    below the projection with the parse inlined into every reference."""
    return df.select("*", F.explode(F.array(value)).alias(name))


WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(text: Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(WHITESPACE))


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 text with an offset, with or without a fraction; null if unparsable."""
    micros = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")  # finer fractions are cut off
    return F.try_to_timestamp(micros, F.lit(ISO_READ_FORMAT))


# A number that JSON lacks, with an even number of quotes behind it: it stands outside of any text.
_NOT_FINITE = (r':\s*-?(?:NaN|Infinity|INF)(?=\s*[,}])'
               r'(?=[^"]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"]*+)*+$)')


def with_json_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name``: the variant of a text that is exactly one JSON object; null for any other text.

    A parser stops after the first complete value and would not see what follows it.  So the text is
    parsed as the first of two list elements, with its own checksum, which it cannot hold, as the second.
    Each text is parsed once, before both elements are looked at.  NaN and infinite numbers, which some writers
    leave in, read as null.  Of a member name that repeats, the last one counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    has_word = text.contains("NaN") | text.contains("Infinity") | text.contains("INF")
    finite = F.when(has_word, F.regexp_replace(text, _NOT_FINITE, ":null")).otherwise(text)
    pair = F.try_parse_json(F.concat(F.lit("["), finite, F.lit(',"'), F.md5(text), F.lit('"]')))
    is_one = (F.try_variant_get("_pair", "$[1]", "string") == F.md5(text)) & strip_ws(text).startswith("{")
    value = F.when(is_one, F.try_variant_get("_pair", "$[0]", "variant"))
    return with_parsed(with_parsed(df, pair, "_pair"), value, name).drop("_pair")


def json_type(value: Column, path: str) -> Column:
    """Type name of a member of a variant, such as BIGINT or STRING; null where it is missing."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def iso_text(ts: Column) -> Column:
    """Render a timestamp as ISO-8601 UTC text with six fraction digits and +00:00.

    Sessions run in UTC (see ``flowlens.session``); the value is first shifted
    so that the rendering is UTC whatever the session time zone."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def floor_time(ts: Column, bucket_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``bucket_seconds`` holding ``ts``."""
    width = F.lit(int(bucket_seconds * 1_000_000))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


__all__ = ["service_for_port", "state_flag", "land_flag", "binary_label", "verdict_label",
           "parse_iso_time", "iso_text", "strip_ws", "with_parsed", "floor_time", "ISO_WRITE_FORMAT"]
