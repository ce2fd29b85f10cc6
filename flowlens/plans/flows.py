"""Flow jobs over a packet-header table: admission, sessions, flow tables and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import floor_time
from flowlens.operators import flows as flow_ops
from flowlens.schemas import FLOW_COLUMNS
from flowlens.session import run_folder, table_path
from flowlens.sources import flow_records as record_io
from flowlens.sources import packets as packet_io

log = logging.getLogger("flowlens")

# SQL statement (DuckDB) for the directed flows of a packet table, used by the
# tests as an independent statement of the session rule: de-duplicate by
# packet_id, admit, then a packet opens a new flow unless it comes at most
# 5,000,000 microseconds after the previous packet of the same key.
DIRECTED_FLOWS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (packet_id) packet_id, ts, src_ip, sport, dst_ip, dport,
         lower(transport) AS protocol, length, coalesce(mf, false) AS mf,
         coalesce(syn, false) AS syn, coalesce(fin, false) AS fin, coalesce(rst, false) AS rst,
         coalesce(ack, false) AS ack, coalesce(urg, false) AS urg, epoch_us(ts) AS us
  FROM packet_headers
  WHERE ts IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND sport IS NOT NULL
    AND dport IS NOT NULL AND transport IS NOT NULL AND length IS NOT NULL
  ORDER BY packet_id
), g AS (
  SELECT *, CASE WHEN us - lag(us) OVER k <= 5000000 THEN 0 ELSE 1 END AS starts
  FROM p WINDOW k AS (PARTITION BY src_ip, sport, dst_ip, dport, protocol ORDER BY us, packet_id)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY src_ip, sport, dst_ip, dport, protocol ORDER BY us, packet_id
                               ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
), f AS (
  SELECT min(packet_id) AS flow_id, src_ip, sport, dst_ip, dport, protocol,
         min(us) AS first_us, max(us) AS last_us, count(*) AS packets, sum(length) AS bytes,
         count(*) FILTER (WHERE mf) AS mf_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND syn) AS syn_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND fin) AS fin_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND rst) AS rst_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND ack) AS ack_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND urg) AS urg_count
  FROM s GROUP BY src_ip, sport, dst_ip, dport, protocol, sid
)
SELECT flow_id, (last_us - first_us) / 1e6 AS duration, protocol AS protocol_type,
       CASE dport WHEN 20 THEN 'ftp_data' WHEN 21 THEN 'ftp' WHEN 22 THEN 'ssh' WHEN 23 THEN 'telnet'
                  WHEN 25 THEN 'smtp' WHEN 53 THEN 'domain_u' WHEN 80 THEN 'http' WHEN 110 THEN 'pop_3'
                  WHEN 143 THEN 'imap4' WHEN 443 THEN 'http_443' WHEN 3306 THEN 'sql_net'
                  WHEN 8080 THEN 'http_8080'
                  ELSE CASE WHEN dport >= 1024 THEN 'private' ELSE 'other' END END AS service,
       CASE WHEN rst_count > 0 AND syn_count > 0 AND ack_count = 0 THEN 'REJ'
            WHEN rst_count > 0 THEN 'RSTR'
            WHEN syn_count > 0 AND fin_count > 0 AND ack_count > 0 THEN 'SF'
            WHEN syn_count > 0 AND fin_count = 0 THEN 'S0' ELSE 'OTH' END AS flag,
       CAST(bytes AS DOUBLE) AS src_bytes, CAST(0 AS DOUBLE) AS dst_bytes,
       CAST(src_ip = dst_ip AND sport = dport AS INTEGER) AS land,
       CAST(mf_count AS INTEGER) AS wrong_fragment, CAST(urg_count AS INTEGER) AS urgent,
       src_ip, dst_ip, sport, dport, make_timestamp(last_us + 5000000) AS captured_at,
       packets, syn_count, fin_count, rst_count, ack_count
FROM f
"""

ADMITTED_PACKETS_SQL = """
SELECT DISTINCT ON (packet_id) packet_id, ts, src_ip, sport, dst_ip, dport,
       lower(transport) AS protocol, length, coalesce(mf, false) AS mf,
       coalesce(syn, false) AS syn, coalesce(fin, false) AS fin, coalesce(rst, false) AS rst,
       coalesce(ack, false) AS ack, coalesce(urg, false) AS urg
FROM packet_headers
WHERE ts IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND sport IS NOT NULL
  AND dport IS NOT NULL AND transport IS NOT NULL AND length IS NOT NULL
ORDER BY packet_id
"""

FLOW_SESSIONS_SQL = f"""
SELECT flow_id, src_ip, sport, dst_ip, dport, protocol_type AS protocol,
       captured_at - INTERVAL 5 SECOND - to_microseconds(CAST(round(duration * 1e6) AS BIGINT)) AS first_ts,
       captured_at - INTERVAL 5 SECOND AS last_ts, packets, CAST(src_bytes AS BIGINT) AS bytes
FROM ({DIRECTED_FLOWS_SQL})
"""

DIRECTED_FLOW_TABLE_SQL = f"""
SELECT flow_id, duration, protocol_type, service, flag, src_bytes, dst_bytes, land, wrong_fragment,
       urgent, src_ip, dst_ip, sport, dport, captured_at
FROM ({DIRECTED_FLOWS_SQL})
"""

TCP_COUNTERS_SQL = f"""
SELECT flow_id, packets, syn_count, fin_count, rst_count, ack_count,
       CAST(urgent AS BIGINT) AS urg_count, flag
FROM ({DIRECTED_FLOWS_SQL})
"""

SERVICE_FLAG_MATRIX_SQL = f"""
SELECT service, flag, count(*) AS flows, CAST(sum(src_bytes + dst_bytes) AS BIGINT) AS bytes,
       CAST(sum(packets) AS BIGINT) AS packets
FROM ({DIRECTED_FLOWS_SQL}) GROUP BY service, flag
"""

# Two-way conversations: the key is the protocol and the unordered endpoint
# pair; a session's source is the sender of its first packet by (ts, packet_id).
TWO_WAY_FLOWS_SQL = f"""
WITH p AS (
  SELECT *, src_ip < dst_ip OR (src_ip = dst_ip AND sport <= dport) AS from_a, epoch_us(ts) AS us
  FROM ({ADMITTED_PACKETS_SQL})
), k AS (
  SELECT *, CASE WHEN from_a THEN src_ip ELSE dst_ip END AS a_ip, CASE WHEN from_a THEN sport ELSE dport END AS a_port,
            CASE WHEN from_a THEN dst_ip ELSE src_ip END AS b_ip, CASE WHEN from_a THEN dport ELSE sport END AS b_port
  FROM p
), g AS (
  SELECT *, CASE WHEN us - lag(us) OVER w <= 5000000 THEN 0 ELSE 1 END AS starts
  FROM k WINDOW w AS (PARTITION BY protocol, a_ip, a_port, b_ip, b_port ORDER BY us, packet_id)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY protocol, a_ip, a_port, b_ip, b_port ORDER BY us, packet_id
                               ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
), f AS (
  SELECT min(packet_id) AS flow_id, protocol, a_ip, a_port, b_ip, b_port,
         min(us) AS first_us, max(us) AS last_us, first(from_a ORDER BY us, packet_id) AS a_first,
         coalesce(sum(length) FILTER (WHERE from_a), 0) AS bytes_a,
         coalesce(sum(length) FILTER (WHERE NOT from_a), 0) AS bytes_b,
         count(*) FILTER (WHERE mf) AS mf_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND syn) AS syn_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND fin) AS fin_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND rst) AS rst_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND ack) AS ack_count,
         count(*) FILTER (WHERE protocol = 'tcp' AND urg) AS urg_count
  FROM s GROUP BY protocol, a_ip, a_port, b_ip, b_port, sid
), o AS (
  SELECT *, CASE WHEN a_first THEN a_ip ELSE b_ip END AS src_ip, CASE WHEN a_first THEN a_port ELSE b_port END AS sport,
            CASE WHEN a_first THEN b_ip ELSE a_ip END AS dst_ip, CASE WHEN a_first THEN b_port ELSE a_port END AS dport,
            CASE WHEN a_first THEN bytes_a ELSE bytes_b END AS sent, CASE WHEN a_first THEN bytes_b ELSE bytes_a END AS received
  FROM f
)
SELECT flow_id, (last_us - first_us) / 1e6 AS duration, protocol AS protocol_type,
       CASE dport WHEN 20 THEN 'ftp_data' WHEN 21 THEN 'ftp' WHEN 22 THEN 'ssh' WHEN 23 THEN 'telnet'
                  WHEN 25 THEN 'smtp' WHEN 53 THEN 'domain_u' WHEN 80 THEN 'http' WHEN 110 THEN 'pop_3'
                  WHEN 143 THEN 'imap4' WHEN 443 THEN 'http_443' WHEN 3306 THEN 'sql_net'
                  WHEN 8080 THEN 'http_8080'
                  ELSE CASE WHEN dport >= 1024 THEN 'private' ELSE 'other' END END AS service,
       CASE WHEN rst_count > 0 AND syn_count > 0 AND ack_count = 0 THEN 'REJ'
            WHEN rst_count > 0 THEN 'RSTR'
            WHEN syn_count > 0 AND fin_count > 0 AND ack_count > 0 THEN 'SF'
            WHEN syn_count > 0 AND fin_count = 0 THEN 'S0' ELSE 'OTH' END AS flag,
       CAST(sent AS DOUBLE) AS src_bytes, CAST(received AS DOUBLE) AS dst_bytes,
       CAST(src_ip = dst_ip AND sport = dport AS INTEGER) AS land,
       CAST(mf_count AS INTEGER) AS wrong_fragment, CAST(urg_count AS INTEGER) AS urgent,
       src_ip, dst_ip, sport, dport, make_timestamp(last_us + 5000000) AS captured_at
FROM o
"""

FLOW_JSON_EXPORT_SQL = f"""
SELECT duration, protocol_type, service, flag, src_bytes, dst_bytes, land, wrong_fragment, urgent,
       src_ip, dst_ip, sport, dport, strftime(captured_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS captured_at
FROM ({DIRECTED_FLOWS_SQL})
"""

FLOW_MINUTE_TIMELINE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, captured_at) AS minute, protocol_type, count(*) AS flows,
       CAST(sum(src_bytes) AS BIGINT) AS bytes
FROM ({DIRECTED_FLOWS_SQL}) GROUP BY 1, 2
"""

PACKET_ADMISSION_REPORT_SQL = """
SELECT count(*) AS packets, count(*) FILTER (WHERE ok) AS admitted, count(*) FILTER (WHERE NOT ok) AS dropped
FROM (SELECT packet_id, bool_or(ts IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND sport IS NOT NULL
                                AND dport IS NOT NULL AND transport IS NOT NULL AND length IS NOT NULL) AS ok
      FROM packet_headers GROUP BY packet_id)
"""

FLOW_STATE_TIMELINE_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, captured_at) AS hour, flag, count(*) AS flows,
       CAST(sum(src_bytes + dst_bytes) AS BIGINT) AS bytes
FROM ({DIRECTED_FLOWS_SQL}) GROUP BY 1, 2
"""


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return packet_io.read_packets(spark, table_path(data_dir, "packet_headers"))


def report_dropped(packets: DataFrame) -> int:
    """Compute and log how many distinct packets the admission rule drops."""
    dropped = packet_io.dropped_packets(packets).first()["dropped"]
    log.info("packet admission: %d packets dropped", dropped)
    return dropped


def packet_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted packets, one row per packet id; logs how many packets were dropped."""
    packets = _packets(spark, data_dir)
    report_dropped(packets)
    return packet_io.admitted_packets(packets)


def flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed idle-gap sessions with their first and last packet times."""
    return flow_ops.session_table(packet_io.admit(_packets(spark, data_dir)))


def flow_tcp_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed flow: TCP bit counts and the derived state flag."""
    return flow_ops.tcp_counters(packet_io.admit(_packets(spark, data_dir)))


def assemble_flow_table(spark: SparkSession, packets: DataFrame, output: str,
                        two_way: bool = False) -> DataFrame:
    """Assemble flows from a packet table, write them as Parquet and read them back.

    The table keeps each flow's packet count.  The admission counts (distinct
    packets received, admitted and dropped) are written next to it as
    ``<output>_admission``: admitted packets are the sum of the flows' counts,
    so only the inadmissible rows need a de-duplication of their own."""
    admitted = packet_io.admit(packets)
    keep = ["packets"]
    flows = (flow_ops.two_way_flows(admitted, keep=keep) if two_way
             else flow_ops.directed_flows(admitted, keep=keep))
    flows.write.parquet(output)
    table = spark.read.parquet(output)
    parts = (table.agg(F.lit("admitted").alias("kind"), F.sum("packets").cast("long").alias("n"))
             .unionByName(packet_io.dropped_packets(packets)
                          .select(F.lit("dropped").alias("kind"), F.col("dropped").cast("long").alias("n"))))
    n = F.coalesce(F.col("n"), F.lit(0))
    report = parts.agg(F.sum(n).alias("packets"),
                       F.sum(F.when(F.col("kind") == "admitted", n).otherwise(0)).alias("admitted"),
                       F.sum(F.when(F.col("kind") == "dropped", n).otherwise(0)).alias("dropped"))
    report.coalesce(1).write.parquet(output + "_admission")
    log.info("flow table written to %s", output)
    return table.select(*FLOW_COLUMNS)


def flow_assembly_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed flow table of a capture archive, stored under the shared work folder."""
    out = run_folder(spark, "flows") + "/flows"
    return assemble_flow_table(spark, _packets(spark, data_dir), out)


def two_way_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way conversations of a capture archive."""
    return flow_ops.two_way_flows(packet_io.admit(_packets(spark, data_dir)))


def service_flag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, bytes and packets per (service, state flag)."""
    return flow_ops.service_flag_matrix(packet_io.admit(_packets(spark, data_dir)))


def packet_admission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct packets received, admitted to flow assembly and dropped."""
    return packet_io.admission_report(_packets(spark, data_dir))


def flow_state_timeline(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Directed flows and bytes per epoch-aligned hour (by closing time) and state flag."""
    flows = flow_ops.directed_flows(packet_io.admit(_packets(spark, data_dir)))
    return (flows.groupBy(floor_time(F.col("captured_at"), bucket_seconds).alias("hour"), "flag")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.sum((F.col("src_bytes") + F.col("dst_bytes")).cast("long")).alias("bytes")))


def flow_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write directed flows as sensor JSON-lines files and read the folder back as text fields."""
    out = run_folder(spark, "flow-export") + "/flows"
    flows = flow_ops.directed_flows(packet_io.admit(_packets(spark, data_dir)))
    record_io.write_flow_json(flows, out)
    return record_io.read_flow_json_text(spark, out)


__all__ = ["packet_admission", "packet_admission_report", "flow_sessions", "flow_tcp_counters",
           "flow_assembly_batch", "two_way_flows", "service_flag_matrix", "flow_state_timeline",
           "flow_json_export", "assemble_flow_table", "report_dropped"]
