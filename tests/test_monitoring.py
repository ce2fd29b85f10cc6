"""Verdict log parsing and the dashboard queries."""

import csv
import glob
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from flowlens.operators import monitoring as mon
from flowlens.plans import monitoring as jobs
from flowlens.sources import exports
from flowlens.sources import prediction_log as plog
from tests.conftest import assert_same


def log_lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_id long, line string")


def line(t="2026-03-02T10:00:01.500000+00:00", src="10.0.0.1", dst="192.168.0.1", proto="tcp", pred=1):
    return json.dumps({"captured_at": t, "src_ip": src, "dst_ip": dst, "sport": 1234, "dport": 80,
                       "protocol_type": proto, "service": "http", "flag": "SF", "prediction": pred})


def test_blank_and_broken_lines_are_skipped(spark):
    df = log_lines(spark, [line(), "", "   \t", line(pred=0), '{"captured_at": "2026-03-0', "[1, 2]"])
    rows = plog.parse_log_lines(df).orderBy("line_id").collect()
    assert [r["verdict"] for r in rows] == ["attack", "normal"]
    q = plog.log_quality(df).first()
    assert (q["lines"], q["blank"], q["broken"], q["rows"]) == (6, 2, 2, 2)


def test_missing_log_reads_as_empty(spark, scratch):
    df = plog.read_json_log(spark, os.path.join(scratch, "no-such-log"))
    assert df.count() == 0 and df.columns[-1] == "verdict"


def test_odd_values(spark):
    df = log_lines(spark, [line(pred=2), line(pred=None), line(t="2026-03-02T10:00:01+00:00"),
                           line(t="not a time"), line(t=None),
                           '{"captured_at": "2026-03-02T10:00:00+00:00", "sport": "x", "prediction": 1.0}'])
    rows = plog.parse_log_lines(df).orderBy("line_id").collect()
    assert [r["verdict"] for r in rows] == [None, None, "attack", "attack", "attack", None]
    assert rows[2]["captured_at"].microsecond == 0 and rows[3]["captured_at"] is None
    assert rows[5]["sport"] is None and rows[5]["prediction"] is None
    summary = mon.attack_summary(plog.parse_log_lines(df)).first()
    assert (summary["total"], summary["attacks"]) == (6, 3)
    assert mon.verdict_counts_per_bucket(plog.parse_log_lines(df), 10).agg(F.sum("count")).first()[0] == 1


def test_empty_window_summary(spark):
    s = mon.attack_summary(plog.parse_log_lines(log_lines(spark, [""]))).first()
    assert (s["total"], s["attacks"], s["attack_rate_pct"]) == (0, 0, None)


def test_buckets_align_to_epoch(spark):
    df = log_lines(spark, [line(t="2026-03-02T10:00:01+00:00"), line(t="2026-03-02T10:00:45+00:00")])
    got = sorted(r["captured_at"].second for r in mon.verdict_counts_per_bucket(plog.parse_log_lines(df), 10).collect())
    assert got == [0, 40]


def test_search_is_an_unanchored_regex(spark):
    df = plog.parse_log_lines(log_lines(spark, [line(src="10.0.0.1", dst="x"), line(src="10.100.2.2", dst="x"),
                                                '{"src_ip": null, "dst_ip": null, "prediction": 1, "protocol_type": "tcp"}']))
    assert [r["src_ip"] for r in mon.ip_search(df, "1.0").collect()] == ["10.100.2.2"]
    assert sorted(r["src_ip"] for r in mon.ip_search(df, "0.0", literal=True).collect()) == ["10.0.0.1"]
    assert mon.ip_search(df, "").count() == 3
    assert mon.history_filter(df, verdicts=[]).count() == 0


def test_latest_window_hides_older_attacks(spark):
    rows = [line(t=f"2026-03-02T10:00:{s:02d}+00:00", pred=0) for s in range(10)]
    rows.append(line(t="2026-03-01T10:00:00+00:00", pred=1))
    window = mon.latest(plog.parse_log_lines(log_lines(spark, rows)), 5)
    assert mon.attack_summary(window).first()["attacks"] == 0
    ties = mon.latest(plog.parse_log_lines(log_lines(spark, [line(), line(), line()])), 2).collect()
    assert [r["line_id"] for r in ties] == [3, 2]


def test_csv_export_quotes_and_round_trips(spark, scratch):
    rows = plog.parse_log_lines(log_lines(spark, [line(src='a,"b"'), line(src="line\nbreak"), line(proto=None)]))
    path = os.path.join(scratch, "history")
    exports.write_history_csv(rows, path)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(exports.EXPORT_COLUMNS)
    assert '"a,""b"""' in text
    parsed = list(csv.reader(io.StringIO(text)))[1:]
    assert sorted(r[1] for r in parsed) == sorted(['a,"b"', "line\nbreak", "10.0.0.1"])
    back = exports.read_history_csv(spark, path).collect()
    assert len(back) == 3 and {r["protocol_type"] for r in back} == {"tcp", None}


def test_attack_breakdown_by_other_columns(spark, small_dir):
    rows = jobs.log_rows(spark, small_dir)
    for column in mon.BREAKDOWN_COLUMNS:
        out = mon.attack_breakdown(rows, column)
        assert out.columns == [column, "count"]
    total = rows.filter((F.col("verdict") == "attack") & F.col("service").isNotNull()).count()
    assert mon.attack_breakdown(rows).agg(F.sum("count")).first()[0] == total


def test_dashboard_refresh_panels(spark, small_dir):
    out = jobs.live_dashboard_refresh(spark, small_dir)
    panels = {r["panel"]: r["n"] for r in out.groupBy("panel").agg(F.count("*").alias("n")).collect()}
    assert panels["summary"] == 1 and panels["recent"] == 50
    summary = out.filter("panel = 'summary'").first()
    assert summary["total"] == min(1000, jobs.log_rows(spark, small_dir).count())
    minute_total = out.filter("panel = 'minute'").agg(F.sum("count")).first()[0]
    assert minute_total <= 1000


@pytest.mark.parametrize("name", [
    "prediction_log_scan", "prediction_log_quality", "latest_predictions", "attack_summary",
    "verdicts_per_minute", "verdicts_per_bucket", "verdicts_by_protocol", "recent_flows",
    "attack_breakdown", "top_attack_sources", "distinct_protocols", "history_filter", "ip_search",
    "history_match_count", "attack_rate_timeline", "service_attack_rates",
])
def test_matches_sql_statement(spark, small_dir, duck, name):
    assert_same(getattr(jobs, name)(spark, small_dir), duck, getattr(jobs, name.upper() + "_SQL"))


def test_history_csv_matches_search(spark, small_dir):
    exported = jobs.history_csv_export(spark, small_dir)
    assert exported.count() == jobs.ip_search(spark, small_dir).count()
