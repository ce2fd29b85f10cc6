"""Rules and spelling decide URLs."""

import pytest
from pyspark.sql import functions as F

from flowlens.llm.urls import judge_urls


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.ORG/es/1?x=/a", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://myexample.org/en/12", "myexample.org", "/en/12", "org/", "allow"),
    ("x://org", "org", "", None, "allow"), ("no scheme.org/", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("http://É.com/fr/é", "É.com", "/fr/é", "com/fr/", "allow"), ("://x.com/de/" + "a" * 9000, "x.com", None, "com/de/", "block"),
])
def test_rules(spark, url, host, path, rule, verdict):
    df = spark.createDataFrame([(url, "mine")], "url string, score string")
    row = judge_urls(df).first()
    assert (row.host, row.rule, row.verdict, row.score) == (host, rule, verdict, "mine")
    assert path is None or row.path == path


def test_spelling_decides_the_rest(spark):
    """Made-up hosts: taught on .org (allowed) and on com/de/ (blocked), judged on .net."""
    n = F.col("id").cast("string")
    rows = spark.range(300).select(F.explode(F.array(
        F.concat(F.lit("http://garden-"), n, F.lit(".org/en/")), F.concat(F.lit("http://casino-"), n, F.lit(".com/de/")),
        F.concat(F.lit("http://garden-"), n, F.lit(".net/")), F.concat(F.lit("http://casino-"), n, F.lit(".net/")))).alias("url"))
    found = judge_urls(rows).where("rule is null").groupBy("verdict", F.substring("host", 1, 6)).count().collect()
    right = sum(r["count"] for r in found if (r[0], r[1]) in {("allow", "garden"), ("block", "casino")})
    assert right > 590
    assert judge_urls(rows.limit(0)).count() == 0
