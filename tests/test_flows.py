"""Packets to flows: admission, session rule, TCP flags, features and the oracles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlens.functions.columns import service_for_port
from flowlens.operators import flows as ops
from flowlens.plans import flows as jobs
from flowlens.schemas import PACKET_SCHEMA
from flowlens.sources import packets as pio
from tests.conftest import assert_same

BASE = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def pkt(pid, sec, src="10.0.0.1", sport=40000, dst="10.0.0.2", dport=80, transport="TCP", length=60,
        mf=False, syn=None, fin=None, rst=None, ack=None, urg=None):
    return (pid, BASE + dt.timedelta(seconds=sec), src, dst, sport, dport, transport, length, mf,
            syn, fin, rst, ack, urg)


def packets(spark, rows):
    return spark.createDataFrame(rows, PACKET_SCHEMA)


def directed(spark, rows, **kw):
    return {r["flow_id"]: r for r in ops.directed_flows(pio.admit(packets(spark, rows)), **kw).collect()}


def test_full_handshake_gives_one_sf_flow(spark):
    flows = directed(spark, [pkt(1, 0.0, syn=True), pkt(2, 0.1, ack=True), pkt(3, 0.4, fin=True, ack=True)])
    f = flows[1]
    assert (f["flag"], f["duration"], f["src_bytes"], f["dst_bytes"]) == ("SF", pytest.approx(0.4), 180.0, 0.0)
    assert f["captured_at"].replace(tzinfo=None) == (BASE + dt.timedelta(seconds=5.4)).replace(tzinfo=None)


@pytest.mark.parametrize("bits,flag", [
    ([dict(syn=True), dict(rst=True)], "REJ"),
    ([dict(rst=True)], "RSTR"),
    ([dict(syn=True), dict(ack=True), dict(fin=True), dict(rst=True)], "RSTR"),
    ([dict(syn=True)], "S0"),
    ([dict(syn=True), dict(ack=True)], "S0"),
    ([dict(syn=True, fin=True)], "OTH"),
    ([dict(ack=True)], "OTH"),
])
def test_state_flag_rules(spark, bits, flag):
    rows = [pkt(i + 1, i * 0.1, **b) for i, b in enumerate(bits)]
    assert directed(spark, rows)[1]["flag"] == flag


def test_udp_bits_are_ignored(spark):
    f = directed(spark, [pkt(1, 0, transport="UDP", syn=True, urg=True, rst=True)])[1]
    assert (f["flag"], f["urgent"], f["protocol_type"]) == ("OTH", 0, "udp")


def test_gap_of_exactly_five_seconds_joins_and_just_over_splits(spark):
    rows = [pkt(1, 0), pkt(2, 5), pkt(3, 10.000001)]
    s = ops.session_table(pio.admit(packets(spark, rows))).orderBy("flow_id").collect()
    assert [r["packets"] for r in s] == [2, 1]


def test_duration_uses_event_time_not_arrival_order(spark):
    f = directed(spark, [pkt(1, 2.0), pkt(2, 1.0)])
    assert f[1]["duration"] == pytest.approx(1.0)


def test_inadmissible_packets_are_dropped_and_reported(spark):
    rows = [pkt(1, 0), pkt(2, 0, transport=None), pkt(3, 0, src=None), pkt(4, 0, sport=None),
            pkt(5, 0, length=None), (6, None, "a", "b", 1, 2, "TCP", 60, False, None, None, None, None, None),
            pkt(7, 0, transport="tcp"), pkt(7, 0, transport="tcp")]
    df = packets(spark, rows)
    admitted = pio.admitted_packets(df).collect()
    assert sorted(r["packet_id"] for r in admitted) == [1, 7]
    assert {r["protocol"] for r in admitted} == {"tcp"}
    rep = pio.admission_report(df).first()
    assert (rep["packets"], rep["admitted"], rep["dropped"]) == (7, 2, 5)


def test_redelivered_copies_count_once(spark):
    rows = [pkt(1, 0, syn=True), pkt(2, 1, ack=True), pkt(2, 1, ack=True), pkt(3, 2, fin=True, ack=True)]
    f = directed(spark, rows)[1]
    assert f["src_bytes"] == 180.0
    t = ops.tcp_counters(pio.admit(packets(spark, rows))).first()
    assert (t["packets"], t["ack_count"]) == (3, 2)


def test_service_names_and_land(spark):
    df = spark.createDataFrame([(53,), (8080,), (1024,), (1023,), (0,), (None,)], "p int")
    got = [r[0] for r in df.select(service_for_port(F.col("p"))).collect()]
    assert got == ["domain_u", "http_8080", "private", "other", "other", "other"]
    flows = directed(spark, [pkt(1, 0, src="1.1.1.1", dst="1.1.1.1", sport=7, dport=7),
                             pkt(2, 0, src="1.1.1.1", dst="1.1.1.1", sport=7, dport=8)])
    assert (flows[1]["land"], flows[2]["land"]) == (1, 0)


def test_fragments_count_any_protocol(spark):
    f = directed(spark, [pkt(1, 0, transport="UDP", mf=True), pkt(2, 0.1, transport="UDP", mf=True)])[1]
    assert f["wrong_fragment"] == 2


def test_refusal_directed_and_two_way(spark):
    # B (the greater endpoint) sends SYN, A answers RST+ACK.
    rows = [pkt(1, 0, src="10.0.0.9", sport=5000, dst="10.0.0.1", dport=80, syn=True, length=60),
            pkt(2, 0.01, src="10.0.0.1", sport=80, dst="10.0.0.9", dport=5000, rst=True, ack=True, length=40)]
    d = directed(spark, rows)
    assert (d[1]["flag"], d[2]["flag"]) == ("S0", "RSTR")
    two = ops.two_way_flows(pio.admit(packets(spark, rows))).collect()
    assert len(two) == 1
    t = two[0]
    assert (t["flag"], t["src_ip"], t["sport"], t["src_bytes"], t["dst_bytes"], t["service"]) == \
        ("RSTR", "10.0.0.9", 5000, 60.0, 40.0, "http")


def test_sessions_merge_across_chunk_edges(spark):
    # One key sending every 2 s for 10 minutes: a single flow over many chunks,
    # and a second flow after a 6 s pause right at a chunk edge.
    rows = [pkt(i + 1, i * 2.0) for i in range(300)]
    rows += [pkt(1000 + i, 600 + 5.999999 + i * 3.0) for i in range(50)]
    s = ops.session_table(pio.admit(packets(spark, rows)), chunk_seconds=60).orderBy("flow_id").collect()
    assert [(r["flow_id"], r["packets"]) for r in s] == [(1, 300), (1000, 50)]
    for chunk in (11, 3, 0.5):
        small = ops.session_table(pio.admit(packets(spark, rows)), chunk_seconds=chunk).orderBy("flow_id").collect()
        assert [(r["flow_id"], r["packets"]) for r in small] == [(1, 300), (1000, 50)]


@pytest.mark.parametrize("chunk", [3, 17, 3600])
def test_any_chunk_length_gives_the_same_flows(spark, small_dir, chunk):
    p = pio.admit(pio.read_packets(spark, f"{small_dir}/packet_headers.parquet"))
    base = sorted(map(tuple, ops.directed_flows(p).collect()))
    assert sorted(map(tuple, ops.directed_flows(p, chunk_seconds=chunk).collect())) == base
    two = sorted(map(tuple, ops.two_way_flows(p).collect()))
    assert sorted(map(tuple, ops.two_way_flows(p, chunk_seconds=chunk).collect())) == two


def test_result_ignores_row_order_and_partitioning(spark, small_dir):
    p = pio.read_packets(spark, f"{small_dir}/packet_headers.parquet")
    a = ops.directed_flows(pio.admit(p)).collect()
    b = ops.directed_flows(pio.admit(p.repartition(7, "packet_id").orderBy(F.rand(3)))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_flows_conserve_packets_and_bytes(spark, small_dir):
    p = pio.read_packets(spark, f"{small_dir}/packet_headers.parquet")
    adm = pio.admitted_packets(p).agg(F.count("*"), F.sum("length")).first()
    s = ops.session_table(pio.admit(p)).agg(F.sum("packets"), F.sum("bytes")).first()
    assert tuple(adm) == tuple(s)
    two = ops.two_way_flows(pio.admit(p), keep=["packets", "bytes"]).agg(
        F.sum("packets"), F.sum("bytes"), F.sum(F.col("src_bytes") + F.col("dst_bytes"))).first()
    assert (two[0], two[1], two[2]) == (adm[0], adm[1], float(adm[1]))


@pytest.mark.parametrize("job,sql", [
    (jobs.packet_admission, jobs.ADMITTED_PACKETS_SQL),
    (jobs.flow_sessions, jobs.FLOW_SESSIONS_SQL),
    (jobs.flow_tcp_counters, jobs.TCP_COUNTERS_SQL),
    (jobs.flow_assembly_batch, jobs.DIRECTED_FLOW_TABLE_SQL),
    (jobs.service_flag_matrix, jobs.SERVICE_FLAG_MATRIX_SQL),
    (jobs.packet_admission_report, jobs.PACKET_ADMISSION_REPORT_SQL),
    (jobs.flow_state_timeline, jobs.FLOW_STATE_TIMELINE_SQL),
    (jobs.two_way_flows, jobs.TWO_WAY_FLOWS_SQL),
    (jobs.flow_json_export, jobs.FLOW_JSON_EXPORT_SQL),
])
def test_matches_sql_statement(spark, small_dir, duck, job, sql):
    assert_same(job(spark, small_dir), duck, sql)


def test_json_export_round_trip(spark, small_dir):
    text = jobs.flow_json_export(spark, small_dir)
    assert text.filter(~F.col("captured_at").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00$")).count() == 0
    back = text.withColumn("captured_at", F.to_timestamp("captured_at"))
    flows = jobs.flow_assembly_batch(spark, small_dir).drop("flow_id")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, flows.collect()))


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_packet_files_in_text_formats(spark, small_dir, scratch, fmt):
    p = pio.read_packets(spark, f"{small_dir}/packet_headers.parquet")
    out = f"{scratch}/packets-{fmt}"
    text = p.withColumn("ts", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"))
    if fmt == "json":
        text.write.json(out)
    else:
        text.write.option("header", "true").csv(out)
    back = pio.read_packets(spark, out, fmt)
    a = ops.directed_flows(pio.admit(p)).collect()
    b = ops.directed_flows(pio.admit(back)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_flow_table_reports_admission(spark, small_dir, duck, scratch):
    out = f"{scratch}/flows"
    table = jobs.assemble_flow_table(spark, pio.read_packets(spark, f"{small_dir}/packet_headers.parquet"), out)
    assert table.columns == ops.FLOW_COLUMNS
    got = spark.read.parquet(out + "_admission").first()
    want = duck.execute(jobs.PACKET_ADMISSION_REPORT_SQL).fetchone()
    assert (got["packets"], got["admitted"], got["dropped"]) == tuple(want)


@pytest.mark.parametrize("two_way", [False, True])
def test_large_captures_get_more_partitions(spark, monkeypatch, two_way):
    admitted = pio.admit(packets(spark, [pkt(i, i % 97, sport=40000 + i % 7) for i in range(200)]))
    columns = ["flow_id", "first_us", "last_us", "packets", "bytes"]
    few = ops.sessions(admitted, two_way=two_way).select(*columns)
    monkeypatch.setattr(ops, "PACKETS_PER_PARTITION", 10)
    many = ops.sessions(admitted, two_way=two_way).select(*columns)
    assert many.rdd.getNumPartitions() == 20
    assert sorted(many.collect()) == sorted(few.collect())
