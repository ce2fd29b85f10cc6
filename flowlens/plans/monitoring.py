"""Dashboard jobs over the verdict log: scan, health, live views and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import incidents
from flowlens.operators import monitoring as mon
from flowlens.session import run_folder, shared_root, table_path
from flowlens.sources import exports
from flowlens.sources import prediction_log as plog
from flowlens.sources import verdict_history as history

# SQL statement (DuckDB) stating how a log line becomes a row; the views below
# build on it.  Tests run these statements against the same tables.
LOG_ROWS_SQL = """
SELECT line_id,
       CAST(try_strptime(line->>'$.captured_at', ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
            AS TIMESTAMP) AS captured_at,
       line->>'$.src_ip' AS src_ip, line->>'$.dst_ip' AS dst_ip,
       CASE WHEN regexp_full_match(line->>'$.sport', '-?[0-9]+') THEN TRY_CAST(line->>'$.sport' AS INTEGER) END AS sport,
       CASE WHEN regexp_full_match(line->>'$.dport', '-?[0-9]+') THEN TRY_CAST(line->>'$.dport' AS INTEGER) END AS dport,
       line->>'$.protocol_type' AS protocol_type, line->>'$.service' AS service, line->>'$.flag' AS flag,
       CASE WHEN regexp_full_match(line->>'$.prediction', '-?[0-9]+') THEN TRY_CAST(line->>'$.prediction' AS INTEGER) END AS prediction,
       CASE WHEN regexp_full_match(line->>'$.prediction', '-?[0-9]+') AND TRY_CAST(line->>'$.prediction' AS INTEGER) = 0 THEN 'normal'
            WHEN regexp_full_match(line->>'$.prediction', '-?[0-9]+') AND TRY_CAST(line->>'$.prediction' AS INTEGER) = 1 THEN 'attack' END AS verdict
FROM prediction_lines
WHERE trim(line) <> '' AND json_valid(line) AND json_type(line::JSON) = 'OBJECT'
"""


def _with_rows(body: str) -> str:
    return f"WITH log_rows AS ({LOG_ROWS_SQL})\n{body}"


def _latest_sql(n: int) -> str:
    return f"SELECT * FROM log_rows ORDER BY captured_at DESC NULLS LAST, line_id DESC LIMIT {n}"


PREDICTION_LOG_SCAN_SQL = _with_rows("SELECT * FROM log_rows")
LATEST_PREDICTIONS_SQL = _with_rows(_latest_sql(1000))
ATTACK_SUMMARY_SQL = _with_rows(f"""
SELECT count(*) AS total, count(*) FILTER (WHERE prediction = 1) AS attacks,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE prediction = 1) / count(*) END AS attack_rate_pct
FROM ({_latest_sql(1000)})""")
VERDICTS_PER_MINUTE_SQL = _with_rows(f"""
SELECT time_bucket(INTERVAL 1 MINUTE, captured_at) AS minute, verdict, count(*) AS count
FROM ({_latest_sql(1000)}) WHERE captured_at IS NOT NULL AND verdict IS NOT NULL GROUP BY 1, 2""")
VERDICTS_PER_BUCKET_SQL = _with_rows("""
SELECT make_timestamp(epoch_us(captured_at) - epoch_us(captured_at) % 10000000) AS captured_at, verdict, count(*) AS count
FROM log_rows WHERE captured_at IS NOT NULL AND verdict IS NOT NULL GROUP BY 1, 2""")
VERDICTS_BY_PROTOCOL_SQL = _with_rows(f"""
SELECT protocol_type, verdict, count(*) AS count FROM ({_latest_sql(1000)})
WHERE protocol_type IS NOT NULL AND verdict IS NOT NULL GROUP BY 1, 2""")
RECENT_FLOWS_SQL = _with_rows(f"""
SELECT line_id, captured_at, src_ip, dst_ip, sport, dport, protocol_type, service, flag, verdict
FROM ({_latest_sql(1000)}) ORDER BY captured_at DESC NULLS LAST, line_id DESC LIMIT 50""")
ATTACK_BREAKDOWN_SQL = _with_rows("""
SELECT service, count(*) AS count FROM log_rows WHERE verdict = 'attack' AND service IS NOT NULL
GROUP BY service ORDER BY count DESC, service""")
TOP_ATTACK_SOURCES_SQL = _with_rows("""
SELECT CAST(row_number() OVER (ORDER BY attacks DESC, src_ip) AS INTEGER) AS rank, src_ip, attacks, distinct_targets
FROM (SELECT src_ip, count(*) AS attacks, count(DISTINCT dst_ip) AS distinct_targets
      FROM log_rows WHERE verdict = 'attack' AND src_ip IS NOT NULL GROUP BY src_ip)
QUALIFY rank <= 10""")
DISTINCT_PROTOCOLS_SQL = _with_rows(f"""
SELECT DISTINCT protocol_type FROM ({_latest_sql(5000)}) WHERE protocol_type IS NOT NULL ORDER BY 1""")
HISTORY_FILTER_SQL = _with_rows(f"""
SELECT * FROM ({_latest_sql(5000)}) WHERE verdict IN ('normal', 'attack') AND protocol_type IS NOT NULL""")
IP_SEARCH_SQL = _with_rows(f"""
SELECT * FROM ({_latest_sql(5000)}) WHERE verdict IN ('normal', 'attack') AND protocol_type IS NOT NULL
  AND (coalesce(regexp_matches(src_ip, '1.0'), false) OR coalesce(regexp_matches(dst_ip, '1.0'), false))""")
HISTORY_MATCH_COUNT_SQL = _with_rows(f"""
SELECT count(*) FILTER (WHERE verdict IN ('normal', 'attack') AND protocol_type IS NOT NULL
  AND (coalesce(regexp_matches(src_ip, '1.0'), false) OR coalesce(regexp_matches(dst_ip, '1.0'), false))) AS matched,
  count(*) AS total
FROM ({_latest_sql(5000)})""")
ATTACK_RATE_TIMELINE_SQL = _with_rows("""
SELECT time_bucket(INTERVAL 1 HOUR, captured_at) AS hour, count(*) AS total,
       count(*) FILTER (WHERE prediction = 1) AS attacks, count(*) FILTER (WHERE prediction = 0) AS normal,
       100.0 * count(*) FILTER (WHERE prediction = 1) / count(*) AS attack_rate_pct
FROM log_rows WHERE captured_at IS NOT NULL GROUP BY 1""")
SERVICE_ATTACK_RATES_SQL = _with_rows("""
SELECT service, count(*) AS flows, count(*) FILTER (WHERE verdict = 'attack') AS attacks,
       100.0 * count(*) FILTER (WHERE verdict = 'attack') / count(*) AS attack_rate_pct
FROM log_rows WHERE service IS NOT NULL AND verdict IS NOT NULL GROUP BY service""")
STREAM_VERDICTS_BY_PROTOCOL_SQL = _with_rows("""
SELECT protocol_type, verdict, count(*) AS count FROM log_rows
WHERE protocol_type IS NOT NULL AND verdict IS NOT NULL GROUP BY 1, 2""")
_RECORD = "captured_at, src_ip, dst_ip, sport, dport, protocol_type, service, flag, prediction, verdict"
VERDICT_HISTORY_SQL = _with_rows(f"SELECT DISTINCT {_RECORD}, CAST(captured_at AS DATE) AS log_date FROM log_rows")
ATTACK_INCIDENTS_SQL = _with_rows(f"""
SELECT src_ip, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS flows,
       count(DISTINCT dst_ip) AS targets, count(DISTINCT dport) AS ports
FROM (SELECT *, sum(opens) OVER (PARTITION BY src_ip ORDER BY captured_at) AS incident
      FROM (SELECT *, CASE WHEN captured_at - lag(captured_at) OVER (PARTITION BY src_ip ORDER BY captured_at)
                                <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
            FROM (SELECT DISTINCT {_RECORD} FROM log_rows)
            WHERE verdict = 'attack' AND captured_at IS NOT NULL AND src_ip IS NOT NULL))
GROUP BY src_ip, incident""")
PREDICTION_LOG_QUALITY_SQL = f"""
WITH log_rows AS ({LOG_ROWS_SQL.replace('SELECT line_id,', 'SELECT line_id, line,', 1)})
SELECT (SELECT count(*) FROM prediction_lines) AS lines,
       (SELECT count(*) FROM prediction_lines WHERE trim(line) = '') AS blank,
       (SELECT count(*) FROM prediction_lines) - (SELECT count(*) FROM prediction_lines WHERE trim(line) = '')
         - (SELECT count(*) FROM log_rows) AS broken,
       (SELECT count(*) FROM log_rows) AS rows,
       (SELECT count(*) FROM log_rows WHERE verdict IS NULL) AS null_verdict,
       (SELECT count(*) FROM log_rows WHERE captured_at IS NULL) AS null_time,
       (SELECT count(*) - count(DISTINCT line) FROM log_rows) AS repeated
"""


def log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed verdict-log rows."""
    lines = plog.read_log_lines(spark, table_path(data_dir, "prediction_lines"))
    return plog.parse_log_lines(lines)


def prediction_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of the verdict log with parsed times and verdict words."""
    return log_rows(spark, data_dir)


def prediction_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, broken and incomplete line counts of the verdict log."""
    return plog.log_quality(plog.read_log_lines(spark, table_path(data_dir, "prediction_lines")))


def latest_predictions(spark: SparkSession, data_dir: str, n: int = mon.LIVE_WINDOW) -> DataFrame:
    """The newest ``n`` verdicts, the window of the live views."""
    return mon.latest(log_rows(spark, data_dir), n)


def attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.attack_summary(latest_predictions(spark, data_dir))


def verdicts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.verdict_counts_per_bucket(latest_predictions(spark, data_dir), 60, "minute")


def verdicts_per_bucket(spark: SparkSession, data_dir: str, bucket_seconds: int = 10) -> DataFrame:
    return mon.verdict_counts_per_bucket(log_rows(spark, data_dir), bucket_seconds)


def verdicts_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.verdicts_by_protocol(latest_predictions(spark, data_dir))


def recent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.recent_flows(log_rows(spark, data_dir))


def attack_breakdown(spark: SparkSession, data_dir: str, column: str = "service") -> DataFrame:
    return mon.attack_breakdown(log_rows(spark, data_dir), column)


def service_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack share per service over the whole log."""
    return mon.service_attack_rates(log_rows(spark, data_dir))


def top_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.top_attack_sources(log_rows(spark, data_dir))


def history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latest(log_rows(spark, data_dir), mon.HISTORY_WINDOW)


def distinct_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.distinct_protocols(history_window(spark, data_dir))


def history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.history_filter(history_window(spark, data_dir))


def ip_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.ip_search(history_window(spark, data_dir))


def history_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.history_match_count(history_window(spark, data_dir))


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the searched history as one CSV file and read its data rows back."""
    out = run_folder(spark, "history-export") + "/history.csv"
    exports.write_history_csv(mon.ip_search(history_window(spark, data_dir)), out)
    return exports.read_history_csv(spark, out)


def attack_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.attack_rate_timeline(log_rows(spark, data_dir))


def live_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything one dashboard refresh shows, from a single read of the log.

    The newest 1,000 rows are materialised once (a checkpoint in the shared
    folder), and the four panels are derived from them: ``summary`` (total,
    attacks, attack_rate_pct), ``minute`` (minute, verdict, count),
    ``protocol`` (protocol_type, verdict, count) and ``recent`` (the newest
    50 flows).  The result is one long table with a ``panel`` column."""
    shared_root(spark)
    window = mon.latest(log_rows(spark, data_dir)).checkpoint(eager=True)
    cols = {"panel": "string", "total": "bigint", "attacks": "bigint", "attack_rate_pct": "double",
            "minute": "timestamp", "verdict": "string", "count": "bigint", "line_id": "bigint",
            "captured_at": "timestamp", "src_ip": "string", "dst_ip": "string", "sport": "int",
            "dport": "int", "protocol_type": "string", "service": "string", "flag": "string"}

    def shape(df: DataFrame, panel: str) -> DataFrame:
        present = set(df.columns)
        return df.select(*[F.lit(panel).alias("panel") if c == "panel"
                           else (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
                           for c, t in cols.items()])
    panels = [shape(mon.attack_summary(window), "summary"),
              shape(mon.verdict_counts_per_bucket(window, 60, "minute"), "minute"),
              shape(mon.verdicts_by_protocol(window), "protocol"),
              shape(mon.recent_flows(window), "recent")]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict log as a history table by date that holds every record once."""
    home = run_folder(spark, "verdict-history")
    history.add_log_lines(plog.read_log_lines(spark, table_path(data_dir, "prediction_lines")), home)
    return history.read_history(spark, home)


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks of the verdict history as incidents: per source, attacks at most an hour apart."""
    return incidents.attack_incidents(verdict_history(spark, data_dir))
