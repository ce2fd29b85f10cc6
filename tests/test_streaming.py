"""Streams equal batch, survive restarts without loss or repeats, and count late rows."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from flowlens.operators import monitoring as mon
from flowlens.schemas import FLOW_COLUMNS
from flowlens.sources import prediction_log as plog
from flowlens.streaming import verdicts as sverd

BASE = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def add_file(spark, df, folder, name):
    """Place one Parquet file in a source folder with a later modification time."""
    tmp = os.path.join(folder + "-tmp", name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(tmp, part), target)
    stamp = time.time() - 1000 + len(os.listdir(folder))
    os.utime(target, (stamp, stamp))


def packet_rows(start_id, start_sec, n_keys=6, per_key=5, step=2.0):
    rows = []
    pid = start_id
    for k in range(n_keys):
        for j in range(per_key):
            rows.append((pid, BASE + dt.timedelta(seconds=start_sec + j * step + k * 0.01),
                         f"10.0.0.{k}", "192.168.0.1", 40000 + k, 80 if k % 2 else 53,
                         "TCP" if k % 2 else "UDP", 60 + j, False, j == 0, j == per_key - 1, False, j > 0, False))
            pid += 1
    return rows


def one_packet(packet_id, seconds):
    return (packet_id, BASE + dt.timedelta(seconds=seconds), "10.9.9.9", "10.0.0.1", 1, 2, "TCP", 60,
            False, True, False, False, False, False)


def test_late_verdicts_are_dropped_and_counted(spark, scratch):
    src = f"{scratch}/src"
    line = lambda i, time: (i, f'{{"captured_at": "2026-03-02T{time}+00:00", "prediction": 1, "protocol_type": "tcp"}}')
    for name, rows in (("a", [line(1, "20:00:00"), line(2, "01:00:00")]), ("b", [line(3, "13:00:00"), line(4, "15:00:00")])):
        add_file(spark, spark.createDataFrame(rows, sverd.LOG_LINE_SCHEMA), src, name)
    sverd.write_end_of_log(spark, src)
    assert sverd.run_verdict_buckets(spark, src, f"{scratch}/out", f"{scratch}/ckpt")["dropped_late"] == 1
    assert sorted(r.captured_at.hour for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 15, 20]


def test_verdict_streams_equal_batch(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/prediction_lines.parquet").select("line_id", "line")
    src = f"{scratch}/src"
    bounds = [lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]]
    add_file(spark, lines.filter(F.col("line_id") <= bounds[0]), src, "a")
    sverd.run_verdicts_by_protocol(spark, src, f"{scratch}/proto", f"{scratch}/ck1")
    add_file(spark, lines.filter(F.col("line_id") > bounds[0]), src, "b")
    sverd.write_end_of_log(spark, src)
    sverd.run_verdicts_by_protocol(spark, src, f"{scratch}/proto", f"{scratch}/ck1")
    report = sverd.run_verdict_buckets(spark, src, f"{scratch}/buckets", f"{scratch}/ck2")
    rows = plog.parse_log_lines(lines)
    want_proto = sorted(map(tuple, mon.verdicts_by_protocol(rows).collect()))
    assert sorted(map(tuple, sverd.current_protocol_counts(spark, f"{scratch}/proto").collect())) == want_proto
    want_buckets = sorted(map(tuple, mon.verdict_counts_per_bucket(rows, 10).collect()))
    got = spark.read.parquet(f"{scratch}/buckets").collect()
    assert report["dropped_late"] == 0
    assert sorted(map(tuple, got)) == want_buckets
