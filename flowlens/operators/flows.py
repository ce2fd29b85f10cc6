"""Packets to flows: idle-gap sessions, TCP counters and the nine features.

Sessions are found in two stages so that no single task ever holds all the
packets of one flow key, however hot that key is (a gateway reusing a few
source ports can carry a large share of all traffic):

1. Packets are grouped by (flow key, time chunk).  Within a group they are
   ordered by (ts, packet_id); a packet starts a new session when it is more
   than ``gap`` after the previous one.  Redelivered copies sit next to their
   original in that order, are marked, and are left out of every counter, so
   no separate de-duplication shuffle is needed.
2. Only sessions that come within ``gap`` of a chunk edge can continue in a
   neighbouring chunk.  Those few "open" sessions (at most two per key and
   chunk) are regrouped by flow key and merged with the same gap rule; all
   other sessions are final after stage 1.

Every per-session value is a count, sum, minimum or maximum, so partial
sessions merge exactly.

Both stages sort their rows.  A capture too large for the session's number of shuffle partitions
gets more of them, so that the memory of a task does not grow with the capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import land_flag, service_for_port, state_flag
from flowlens.schemas import FLOW_COLUMNS, FLOW_KEY, TCP_BITS

DEFAULT_GAP_SECONDS = 5.0
DEFAULT_CHUNK_SECONDS = 60
PACKETS_PER_PARTITION = 500_000

_COUNTERS = ["packets", "bytes", "bytes_a", "bytes_b", "mf_count",
             *[f"{b}_count" for b in TCP_BITS]]


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def with_two_way_key(packets: DataFrame) -> DataFrame:
    """Add the unordered endpoint pair (a = lesser, b = greater) and the sender side."""
    src = F.struct(F.col("src_ip").alias("ip"), F.col("sport").alias("port"))
    dst = F.struct(F.col("dst_ip").alias("ip"), F.col("dport").alias("port"))
    return (packets
            .withColumn("_a", F.least(src, dst))
            .withColumn("_b", F.greatest(src, dst))
            .withColumn("from_a", src == F.col("_a"))
            .select("*", F.col("_a.ip").alias("a_ip"), F.col("_a.port").alias("a_port"),
                    F.col("_b.ip").alias("b_ip"), F.col("_b.port").alias("b_port"))
            .drop("_a", "_b"))


def partitions_for(packets: int) -> int:
    """Partitions to sort so many packets in, or the flows that they make."""
    return -(-packets // PACKETS_PER_PARTITION)


def spread(rows: DataFrame, partitions: int, key: list[str]) -> DataFrame:
    """``rows`` by ``key`` in ``partitions``, if these are more than a shuffle makes anyway."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *key) if partitions > usual else rows


def _chunk_sessions(packets: DataFrame, key: list[str], gap_us: int, chunk_us: int, partitions: int) -> DataFrame:
    """Stage 1: sessions of each (key, time chunk), copies excluded from counters."""
    p = (packets.withColumn("_us", F.unix_micros("ts"))
         .withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_us)).cast("long")))
    p = spread(p, partitions, [*key, "_chunk"])
    w = Window.partitionBy(*key, "_chunk").orderBy("_us", "packet_id")
    prev_us = F.lag("_us").over(w)
    prev_id = F.lag("packet_id").over(w)
    p = (p.withColumn("_copy", F.coalesce((prev_id == F.col("packet_id")) & (prev_us == F.col("_us")), F.lit(False)))
         .withColumn("_new", F.when(prev_us.isNull() | ((F.col("_us") - prev_us) > F.lit(gap_us)), 1).otherwise(0)))
    p = p.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    orig = ~F.col("_copy")
    tcp = F.col("protocol") == F.lit("tcp")
    first_key = F.struct(F.col("_us"), F.col("packet_id"))
    return (p.groupBy(*key, "_chunk", "_sid").agg(
        F.min("packet_id").alias("flow_id"),
        F.min("_us").alias("first_us"),
        F.max("_us").alias("last_us"),
        F.min(first_key).alias("first_key"),
        F.min_by("from_a", first_key).alias("first_from_a"),
        F.count_if(orig).alias("packets"),
        F.sum(F.when(orig, F.col("length")).otherwise(F.lit(0))).alias("bytes"),
        F.sum(F.when(orig & F.col("from_a"), F.col("length")).otherwise(F.lit(0))).alias("bytes_a"),
        F.sum(F.when(orig & ~F.col("from_a"), F.col("length")).otherwise(F.lit(0))).alias("bytes_b"),
        F.count_if(orig & F.col("mf")).alias("mf_count"),
        *[F.count_if(orig & tcp & F.col(b)).alias(f"{b}_count") for b in TCP_BITS],
    ))


def _merge_open_sessions(chunks: DataFrame, key: list[str], gap_us: int, chunk_us: int, partitions: int) -> DataFrame:
    """Stage 2: merge sessions that continue across chunk edges.

    Open sessions (within ``gap`` of their chunk's start or end) of one key
    share a window partition and merge by the gap rule; every other session
    gets a partition of its own (its flow id), so a hot key spreads out and
    the stage needs a single exchange of session rows, not packets."""
    start = F.col("_chunk") * F.lit(chunk_us)
    near_edge = ((F.col("first_us") - start) <= F.lit(gap_us)) | \
                ((start + F.lit(chunk_us) - F.col("last_us")) <= F.lit(gap_us))
    tagged = chunks.withColumn("_part", F.when(near_edge, F.lit(None)).otherwise(F.col("flow_id")))
    tagged = spread(tagged, partitions, [*key, "_part"])
    w = Window.partitionBy(*key, "_part").orderBy("first_us", "flow_id")
    prev_last = F.lag("last_us").over(w)
    tagged = tagged.withColumn(
        "_new", F.when(prev_last.isNull() | ((F.col("first_us") - prev_last) > F.lit(gap_us)), 1).otherwise(0))
    tagged = tagged.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return tagged.groupBy(*key, "_part", "_grp").agg(
        F.min("flow_id").alias("flow_id"),
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.min_by("first_from_a", "first_key").alias("first_from_a"),
        *[F.sum(c).alias(c) for c in _COUNTERS],
    ).drop("_part", "_grp")


def sessions(packets: DataFrame, key: list[str] | None = None, gap_seconds: float = DEFAULT_GAP_SECONDS,
             chunk_seconds: float = DEFAULT_CHUNK_SECONDS, two_way: bool = False) -> DataFrame:
    """Idle-gap sessions of admitted packets.

    One row per session: the key columns, ``flow_id`` (smallest packet id),
    ``first_us``/``last_us`` (epoch microseconds), ``first_from_a`` (two-way
    orientation), and the counters ``packets``, ``bytes``, ``bytes_a``,
    ``bytes_b``, ``mf_count`` and ``<bit>_count`` (TCP packets with the bit).

    ``chunk_seconds`` bounds the time span one task sees of a key.  Any length
    gives the same sessions: shorter chunks spread a very hot key over more
    tasks, at the price of more sessions in the edge-merge stage (below twice
    the gap every session takes part in it).
    """
    gap_us, chunk_us = _micros(gap_seconds), _micros(chunk_seconds)
    if chunk_us <= 0:
        raise ValueError("chunk_seconds must be positive")
    if two_way:
        packets = with_two_way_key(packets)
        key = key or ["protocol", "a_ip", "a_port", "b_ip", "b_port"]
    else:
        packets = packets.withColumn("from_a", F.lit(True))
        key = key or FLOW_KEY
    partitions = partitions_for(packets.count())
    stage1 = _chunk_sessions(packets, key, gap_us, chunk_us, partitions)
    return _merge_open_sessions(stage1, key, gap_us, chunk_us, partitions)


def session_table(packets: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
                  chunk_seconds: float = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Directed sessions as a table: key, flow_id, first_ts, last_ts, packets, bytes."""
    s = sessions(packets, gap_seconds=gap_seconds, chunk_seconds=chunk_seconds)
    return s.select("flow_id", *FLOW_KEY,
                    F.timestamp_micros("first_us").alias("first_ts"),
                    F.timestamp_micros("last_us").alias("last_ts"),
                    F.col("packets").cast("long").alias("packets"),
                    F.col("bytes").cast("long").alias("bytes"))


def tcp_counters(packets: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
                 chunk_seconds: float = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per directed flow: packets, TCP packets per header bit, and the state flag."""
    s = sessions(packets, gap_seconds=gap_seconds, chunk_seconds=chunk_seconds)
    return s.select("flow_id", F.col("packets").cast("long").alias("packets"),
                    *[F.col(f"{b}_count").cast("long").alias(f"{b}_count") for b in TCP_BITS],
                    state_flag(F.col("syn_count"), F.col("fin_count"), F.col("rst_count"),
                               F.col("ack_count")).alias("flag"))


def flow_records(s: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS, two_way: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """The 15-column flow table from sessions (see ``FLOW_COLUMNS``).

    Directed flows put every byte in ``src_bytes``.  Two-way flows are
    oriented by the sender of their first packet: its bytes are ``src_bytes``,
    the other side's ``dst_bytes``.  ``captured_at`` is the moment the flow
    closes: last packet plus the idle gap.
    """
    gap_us = _micros(gap_seconds)
    if two_way:
        a_first = F.col("first_from_a")
        src_ip = F.when(a_first, F.col("a_ip")).otherwise(F.col("b_ip"))
        sport = F.when(a_first, F.col("a_port")).otherwise(F.col("b_port"))
        dst_ip = F.when(a_first, F.col("b_ip")).otherwise(F.col("a_ip"))
        dport = F.when(a_first, F.col("b_port")).otherwise(F.col("a_port"))
        src_bytes = F.when(a_first, F.col("bytes_a")).otherwise(F.col("bytes_b"))
        dst_bytes = F.when(a_first, F.col("bytes_b")).otherwise(F.col("bytes_a"))
    else:
        src_ip, sport, dst_ip, dport = F.col("src_ip"), F.col("sport"), F.col("dst_ip"), F.col("dport")
        src_bytes, dst_bytes = F.col("bytes"), F.lit(0)
    out = s.select(
        F.col("flow_id"),
        ((F.col("last_us") - F.col("first_us")) / F.lit(1_000_000.0)).alias("duration"),
        F.col("protocol").alias("protocol_type"),
        service_for_port(dport).alias("service"),
        state_flag(F.col("syn_count"), F.col("fin_count"), F.col("rst_count"), F.col("ack_count")).alias("flag"),
        src_bytes.cast("double").alias("src_bytes"),
        dst_bytes.cast("double").alias("dst_bytes"),
        land_flag(src_ip, dst_ip, sport, dport).alias("land"),
        F.col("mf_count").cast("int").alias("wrong_fragment"),
        F.col("urg_count").cast("int").alias("urgent"),
        src_ip.alias("src_ip"), dst_ip.alias("dst_ip"),
        sport.alias("sport"), dport.alias("dport"),
        F.timestamp_micros(F.col("last_us") + F.lit(gap_us)).alias("captured_at"),
        *[F.col(c) for c in (keep or [])],
    )
    return out


def directed_flows(packets: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
                   chunk_seconds: float = DEFAULT_CHUNK_SECONDS, keep: list[str] | None = None) -> DataFrame:
    """Directed flow records from admitted packets (copies allowed in the input)."""
    s = sessions(packets, gap_seconds=gap_seconds, chunk_seconds=chunk_seconds)
    return flow_records(s, gap_seconds, keep=keep)


def two_way_flows(packets: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
                  chunk_seconds: float = DEFAULT_CHUNK_SECONDS, keep: list[str] | None = None) -> DataFrame:
    """Conversations in both directions as one flow each, oriented by the first sender."""
    s = sessions(packets, gap_seconds=gap_seconds, chunk_seconds=chunk_seconds, two_way=True)
    return flow_records(s, gap_seconds, two_way=True, keep=keep)


def service_flag_matrix(packets: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
                        chunk_seconds: float = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Flows, bytes and packets per (service, connection state) pair."""
    flows = directed_flows(packets, gap_seconds, chunk_seconds, keep=["packets"])
    return (flows.groupBy("service", "flag")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.sum((F.col("src_bytes") + F.col("dst_bytes")).cast("long")).alias("bytes"),
                 F.sum("packets").cast("long").alias("packets")))


__all__ = ["sessions", "session_table", "tcp_counters", "flow_records", "directed_flows",
           "two_way_flows", "service_flag_matrix", "FLOW_COLUMNS"]
