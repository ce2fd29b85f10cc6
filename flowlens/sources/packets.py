"""Packet header source: fixed-schema reads and admission to flow assembly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schemas import PACKET_SCHEMA, TCP_BITS

ADMITTED_COLUMNS = ["packet_id", "ts", "src_ip", "sport", "dst_ip", "dport", "protocol",
                    "length", "mf", *TCP_BITS]


# Reader options per file format.  JSON and CSV carry times as ISO-8601 text;
# CSV files have a header row.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "mode": "PERMISSIVE"},
    "csv": {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "mode": "PERMISSIVE"},
}


def read_packets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read packet headers with the fixed packet schema from Parquet, JSON lines or CSV.

    A value that does not fit its column reads as null, so the admission rule
    drops such packets instead of failing the job."""
    return spark.read.schema(PACKET_SCHEMA).options(**_FORMAT_OPTIONS[fmt]).format(fmt).load(path)


def read_packet_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Watch a folder of packet-header files (Parquet, JSON lines or CSV) as a stream."""
    reader = spark.readStream.schema(PACKET_SCHEMA).options(**_FORMAT_OPTIONS[fmt]).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def admissible(df: DataFrame | None = None) -> Column:
    """True for packets that can be keyed to a flow: time, both endpoints,
    both ports, a transport protocol and a length are all present."""
    cols = ["ts", "src_ip", "dst_ip", "sport", "dport", "transport", "length"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def admit(packets: DataFrame) -> DataFrame:
    """Keep admissible packets; lower-case the protocol and read null bits as false.

    Redelivered copies are not removed here: the flow operators remove them in
    the same exchange that groups packets by flow key, which saves a shuffle."""
    return (packets.filter(admissible())
            .select("packet_id", "ts", "src_ip", "sport", "dst_ip", "dport",
                    F.lower("transport").alias("protocol"), "length",
                    *[F.coalesce(F.col(b), F.lit(False)).alias(b) for b in ["mf", *TCP_BITS]]))


def admitted_packets(packets: DataFrame) -> DataFrame:
    """One row per admitted packet: redelivered copies (same packet_id) collapse."""
    return admit(packets).dropDuplicates(["packet_id"]).select(*ADMITTED_COLUMNS)


def admission_report(packets: DataFrame) -> DataFrame:
    """One row: distinct packets received, admitted and dropped.

    Reads only the key columns, so Parquet prunes the rest of the scan."""
    per_packet = (packets.select("packet_id", admissible().alias("ok"))
                  .groupBy("packet_id").agg(F.max("ok").alias("ok")))
    return per_packet.agg(F.count(F.lit(1)).alias("packets"),
                          F.count_if("ok").alias("admitted"),
                          F.count_if(~F.col("ok")).alias("dropped"))


def dropped_packets(packets: DataFrame) -> DataFrame:
    """One row: distinct packets that cannot be keyed to a flow.

    Only inadmissible rows (a small share) are de-duplicated, so this costs a
    scan and a small exchange, not a shuffle of every packet id."""
    return packets.filter(~admissible()).agg(F.count_distinct("packet_id").alias("dropped"))
