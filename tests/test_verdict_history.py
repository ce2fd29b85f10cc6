"""The verdict history over several runs, and the incidents in it."""

import datetime as dt
import json
import random

from flowlens.operators.incidents import attack_incidents
from flowlens.plans import monitoring
from flowlens.sources import verdict_history as history
from tests.conftest import assert_same, rows

LINES = "line_id long, line string"


def made_up_lines(number, seed=1):
    """Few values, so that many lines repeat; some are broken, some without a time."""
    rng = random.Random(seed)
    for i in range(number):
        day = rng.randrange(1, 5)
        record = {"captured_at": rng.choice([f"2026-03-0{day}T23:59:59.5+00:00", f"2026-03-0{day}T23:59:59.500000+00:00",
                                             f"2026-03-0{day}T00:00:00+00:00", None]),
                  "src_ip": rng.choice(["a", "A", None]), "dst_ip": "b", "sport": rng.choice([1, None]), "dport": 2,
                  "protocol_type": "tcp", "service": "http", "flag": "SF", "prediction": rng.choice([0, 1, 2, None])}
        yield i, rng.choice([json.dumps(record)] * 9 + [json.dumps(record)[:-3]])


def test_runs_add_up_to_the_history_at_once(spark, scratch):
    lines = list(made_up_lines(600))
    frame = lambda part: spark.createDataFrame(part, LINES)
    history.add_log_lines(frame(lines), scratch + "/once")
    once = rows(history.read_history(spark, scratch + "/once").collect())
    assert len(once) == len(set(once)) > 100
    random.Random(2).shuffle(lines)
    home = scratch + "/grown"
    assert history.read_history(spark, home).count() == 0
    for part in (lines[:50], lines[40:300], lines[300:], []):
        history.add_log_lines(frame(part), home)
    assert rows(history.read_history(spark, home).collect()) == once
    runs = history.published_runs(spark, home)
    assert history.add_log_lines(frame(lines), home) == 0
    assert history.published_runs(spark, home) == runs
    rejected = [line for line in lines if not line[1].endswith("}")]
    assert rows(history.read_rejects(spark, home).collect()) == rows(rejected)
    history.compact(spark, home)
    assert len(history.published_runs(spark, home)) == 1
    history.add_log_lines(frame([(9999, '{"src_ip": "new"}'), lines[0]]), home)
    assert len(rows(history.read_history(spark, home).collect())) == len(once) + 1
    assert history.read_rejects(spark, home).count() == len(rejected)


def test_readers_see_published_runs_only(spark, scratch, monkeypatch):
    frame = spark.createDataFrame(list(made_up_lines(50)), LINES)
    history.add_log_lines(frame.limit(10), scratch)
    before = rows(history.read_history(spark, scratch).collect())

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(history, "publish", stop)
        try:
            history.add_log_lines(frame, scratch)
        except InterruptedError:
            pass
    assert rows(history.read_history(spark, scratch).collect()) == before
    history.add_log_lines(frame, scratch)
    history.add_log_lines(frame, scratch + "-once")
    assert rows(history.read_history(spark, scratch).collect()) == rows(history.read_history(spark, scratch + "-once").collect())


def test_follows_a_growing_log(spark, scratch):
    lines = list(made_up_lines(200))
    for part in (lines[:80], lines[60:]):
        spark.createDataFrame(part, LINES).coalesce(1).write.mode("append").parquet(scratch + "/log")
        history.follow_log(spark, scratch + "/log", scratch + "/grown", scratch + "/checkpoint")
    history.add_log_lines(spark.createDataFrame(lines, LINES), scratch + "/once")
    assert rows(history.read_history(spark, scratch + "/grown").collect()) == rows(
        history.read_history(spark, scratch + "/once").collect())


def test_history_and_incidents_of_a_log(spark, small_dir, duck):
    assert_same(monitoring.verdict_history(spark, small_dir), duck, monitoring.VERDICT_HISTORY_SQL)
    assert_same(monitoring.attack_incidents(spark, small_dir), duck, monitoring.ATTACK_INCIDENTS_SQL)


def test_incidents_end_after_a_quiet_hour(spark):
    start, second = dt.datetime(2026, 3, 2, 5, 30, tzinfo=dt.timezone.utc), dt.timedelta(seconds=1)
    times = [0, 0, 3600, 7200, 10801, 30000, 33600, 33601, 90000]  # an hour joins, a second more does not
    records = [("a", f"t{i % 3}" if i else None, i % 2, start + t * second, "attack") for i, t in enumerate(times)]
    records += [("b", "t", 1, start, "attack"), ("b", "t", 1, start, "normal"), (None, "t", 1, start, "attack"),
                ("c", "t", 1, None, "attack")]
    df = spark.createDataFrame(records, "src_ip string, dst_ip string, dport int, captured_at timestamp, verdict string")
    groups = [[0, 1, 2, 3], [4], [5, 6, 7], [8]]
    expected = [("a", records[g[0]][3], records[g[-1]][3], len(g), len({records[i][1] for i in g} - {None}),
                 len({i % 2 for i in g})) for g in groups] + [("b", start, start, 1, 1, 1)]
    for stretch in (1000, 3600, 21600):
        assert rows(attack_incidents(df, stretch_seconds=stretch).collect()) == rows(expected)
