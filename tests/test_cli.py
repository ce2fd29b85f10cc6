"""The command line runs a named job and writes or shows its result."""

from flowlens.__main__ import main
from flowlens.jobs import BATCH_JOBS


def test_list(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(BATCH_JOBS) and "service_flag_matrix" in names


def test_run_writes_output(spark, small_dir, scratch):
    out = f"{scratch}/summary"
    assert main(["run", "attack_summary", small_dir, "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["total"] >= row["attacks"] >= 0
