"""Property tests: flows from random packets equal a plain Python sessionizer."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowlens.operators import flows as ops
from flowlens.schemas import PACKET_SCHEMA
from flowlens.sources import packets as pio

BASE = dt.datetime(2026, 3, 2, 12, 0, 59, tzinfo=dt.timezone.utc)
ENDPOINTS = [("10.0.0.1", 1000), ("10.0.0.2", 80), ("10.0.0.1", 80), ("10.0.0.3", 53)]
GAP_US = 5_000_000
SERVICES = {80: "http", 53: "domain_u"}

packet = st.tuples(
    st.integers(0, 3), st.integers(0, 3),                      # sender, receiver endpoint
    st.sampled_from([0, 1_000_000, 4_999_999, 5_000_000, 5_000_001, 7_000_000]),  # gap before
    st.sampled_from(["TCP", "tcp", "UDP"]),
    st.integers(40, 1500),
    st.booleans(), st.booleans(), st.booleans(), st.booleans(), st.booleans(), st.booleans(),
    st.booleans(),                                             # delivered twice
)


def build(spec):
    rows, t = [], 0
    for i, (s, r, gap, proto, length, mf, syn, fin, rst, ack, urg, twice) in enumerate(spec):
        t += gap
        (sip, sp), (dip, dp) = ENDPOINTS[s], ENDPOINTS[r]
        row = (i + 1, BASE + dt.timedelta(microseconds=t), sip, dip, sp, dp, proto, length, mf,
               syn, fin, rst, ack, urg)
        rows.append(row)
        if twice:
            rows.append(row)
    return rows


def flag(c):
    if c["rst"] and c["syn"] and not c["ack"]:
        return "REJ"
    if c["rst"]:
        return "RSTR"
    if c["syn"] and c["fin"] and c["ack"]:
        return "SF"
    if c["syn"] and not c["fin"]:
        return "S0"
    return "OTH"


def brute_force(rows, two_way):
    unique = {r[0]: r for r in rows}
    groups = {}
    for r in sorted(unique.values(), key=lambda r: (r[1], r[0])):
        pid, ts, sip, dip, sp, dp, proto, length, mf, syn, fin, rst, ack, urg = r
        proto = proto.lower()
        ends = sorted([(sip, sp), (dip, dp)]) if two_way else [(sip, sp), (dip, dp)]
        groups.setdefault((proto, *ends[0], *ends[1]), []).append(r)
    out = []
    for key, pk in groups.items():
        sessions = [[pk[0]]]
        for prev, cur in zip(pk, pk[1:]):
            us = (cur[1] - prev[1]) // dt.timedelta(microseconds=1)
            if us > GAP_US:
                sessions.append([cur])
            else:
                sessions[-1].append(cur)
        for s in sessions:
            first = s[0]
            src, dst = (first[2], first[4]), (first[3], first[5])
            tcp = key[0] == "tcp"
            c = {b: sum(1 for p in s if tcp and p[9 + i]) for i, b in enumerate(["syn", "fin", "rst", "ack", "urg"])}
            sent = sum(p[7] for p in s if (p[2], p[4]) == src)
            total = sum(p[7] for p in s)
            dur = (s[-1][1] - s[0][1]) / dt.timedelta(seconds=1)
            out.append((min(p[0] for p in s), round(dur, 6), key[0],
                        SERVICES.get(dst[1], "private" if dst[1] >= 1024 else "other"), flag(c),
                        float(sent if two_way else total), float(total - sent if two_way else 0),
                        int(src == dst), sum(1 for p in s if p[8]), c["urg"], src[0], dst[0], src[1], dst[1]))
    return sorted(out)


def spark_flows(spark, rows, two_way):
    df = pio.admit(spark.createDataFrame(rows, PACKET_SCHEMA))
    f = ops.two_way_flows(df, chunk_seconds=7) if two_way else ops.directed_flows(df, chunk_seconds=7)
    return sorted((r["flow_id"], round(r["duration"], 6), r["protocol_type"], r["service"], r["flag"],
                   r["src_bytes"], r["dst_bytes"], r["land"], r["wrong_fragment"], r["urgent"],
                   r["src_ip"], r["dst_ip"], r["sport"], r["dport"]) for r in f.collect())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=st.lists(packet, min_size=1, max_size=25), two_way=st.booleans())
def test_flows_equal_brute_force(spark, spec, two_way):
    rows = build(spec)
    assert spark_flows(spark, rows, two_way) == brute_force(rows, two_way)


scored_row = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([0, 1, 1, 0, 2]),
                       st.sampled_from([0.0, 1.0, 1.0, 0.0, 3.0]), st.sampled_from([0.1, 0.25, 0.5, 0.5, 0.9]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(scored_row, min_size=1, max_size=40))
def test_cells_and_auc_equal_brute_force(spark, rows):
    from pyspark.sql import functions as F
    from flowlens.operators import evaluation as ev
    df = spark.createDataFrame(rows, "model string, label int, prediction double, score double")
    cells = {r["model"]: r for r in ev.confusion_matrix(df).collect()}
    auc = {r["model"]: r["auc"] for r in ev.roc_auc(df, score=F.col("score")).collect()}
    for m in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == m]
        both = [r for r in mine if r[1] in (0, 1) and r[2] in (0.0, 1.0)]
        c = cells[m]
        assert c["tp"] + c["fp"] + c["tn"] + c["fn"] == len(both)
        assert c["tp"] == sum(1 for r in both if r[1] == 1 and r[2] == 1.0)
        pos = [r[3] for r in mine if r[1] == 1]
        neg = [r[3] for r in mine if r[1] == 0]
        if not pos or not neg:
            assert auc[m] is None
        else:
            pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
            assert abs(auc[m] - pairs / (len(pos) * len(neg))) < 1e-12
