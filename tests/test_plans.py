"""Plan shapes that keep the jobs scalable: one scan, few exchanges, no single-task stages."""

import re

from flowlens.plans import flows, monitoring


def physical(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, flags=re.M))


def test_flow_job_scans_packets_once_with_three_exchanges(spark, small_dir):
    plan = physical(flows.service_flag_matrix(spark, small_dir))
    assert operators(plan, "Scan parquet") == 1
    # packets by (key, chunk); session rows by key; (service, flag) totals
    assert operators(plan, "Exchange") == 3


def test_admission_filters_reach_the_scan(spark, small_dir):
    plan = physical(flows.flow_sessions(spark, small_dir))
    for column in ["ts", "src_ip", "dst_ip", "sport", "dport", "transport", "length"]:
        assert f"IsNotNull({column})" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "urg:boolean" not in read_schema and "mf:boolean" not in read_schema


def test_top_n_window_is_take_ordered(spark, small_dir):
    plan = physical(monitoring.latest_predictions(spark, small_dir))
    assert operators(plan, "TakeOrderedAndProject") == 1
