"""Allow or block URLs by rules and, where no rule fits, by how they are spelt.

The URLs that rules decide teach two character models, one of accepted and one of
rejected URLs.  A model predicts each character from the up to ``ORDER`` before
it; counts of a longer context are smoothed with the prediction of the next
shorter one.  A URL's score is the mean difference of the two log-likelihoods per
character.  The threshold is set on rule-decided URLs that were kept out of
training, where as many accepted as rejected ones fall on the wrong side (for
normally spread scores).

Everything is a join or an aggregate over character n-grams.  Counting, not the
number of URLs, bounds the model: n-grams are summed before any shuffle, and equal
URLs are scored once.

A null URL, or one without ``://``, has an empty host and path.  Without accepted
or without rejected examples there is no model, and URLs that no rule decides are
allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.shared import table, written

ALLOW, BLOCK = "allow", "block"
# (verdict, host and path): a rule fits the host, its subdomains and every path that starts like its own.
RULES = [(ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"),
         (ALLOW, "com/fr/"), (BLOCK, "com/de/")]

ORDER = 4
SMOOTHING = 2.0          # weight of the shorter context's prediction, in observations
ALPHABET = 256           # the shortest context falls back to one in so many characters
CALIBRATION_SHARE = 5    # one labelled URL in so many sets the threshold
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
EDGE = "\u0001"          # stands before and after a URL


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    pattern = r"^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, pattern, 1), UPPER, LOWER), F.regexp_extract(rest, pattern, 2)


def apply_rules(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """struct<rule, verdict> of the longest fitting rule, or null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + start))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _grams(target: Column) -> Column:
    """Every character of a URL, each after the ``ORDER`` characters before it."""
    text = F.concat(F.lit(EDGE * ORDER), target, F.lit(EDGE))
    return F.transform(F.sequence(F.lit(1), F.length(target) + 1), lambda i: F.substr(text, i, F.lit(ORDER + 1)))


def gram_scores(grams: DataFrame) -> DataFrame:
    """(gram, score): log-likelihood difference of its last character, from (gram, accepted, rejected) counts."""
    sums = [F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")]
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order")
    parts = grams.select("gram", "accepted", "rejected", orders).withColumns({
        "seen": F.expr(f"substr(gram, {ORDER + 1} - order)"),
        "context": F.expr(f"substr(gram, {ORDER + 1} - order, order)")})
    seen = parts.groupBy("order", "seen").agg(*sums)
    contexts = parts.groupBy("order", "context").agg(*sums)
    joined = (parts.select("gram", "order", "seen", "context").join(seen, ["order", "seen"])
              .join(contexts.withColumnsRenamed({"accepted": "all_accepted", "rejected": "all_rejected"}),
                    ["order", "context"]))
    counts = joined.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct(
        "order", "accepted", "rejected", "all_accepted", "all_rejected"))).alias("counts"))

    def likelihood(kind: str) -> Column:
        return F.log(F.aggregate("counts", F.lit(1 / ALPHABET), lambda shorter, c: (
            (c[kind] + SMOOTHING * shorter) / (c[f"all_{kind}"] + SMOOTHING))))

    return counts.select("gram", (likelihood("accepted") - likelihood("rejected")).alias("score"))


def score_urls(labelled: DataFrame) -> DataFrame:
    """(target, score) of every distinct target in (target, verdict); null verdicts teach nothing."""
    targets = labelled.groupBy("target").agg(F.max("verdict").alias("verdict"), F.count("*").alias("n"))
    teaches = ~is_calibration(F.col("target"))
    taught = lambda verdict: F.when((F.col("verdict") == verdict) & teaches, 1).otherwise(0)
    grams = targets.select("target", F.explode(_grams(F.col("target"))).alias("gram"),
                           taught(ALLOW).alias("accepted"), taught(BLOCK).alias("rejected"))
    counts = grams.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    return (grams.select("target", "gram").join(gram_scores(counts), "gram")
            .groupBy("target").agg(F.avg("score").alias("score")))


def is_calibration(target: Column) -> Column:
    return F.pmod(F.xxhash64(target), F.lit(CALIBRATION_SHARE)) == 0


def threshold(scored: DataFrame) -> float | None:
    """The score at which both kinds of error are equally likely, from (target, verdict, score)."""
    spread = {r.verdict: r for r in scored.where(is_calibration(F.col("target")) & F.col("verdict").isNotNull())
              .groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd")).collect()}
    if len(spread) < 2:
        return None
    good, bad = spread[ALLOW], spread[BLOCK]
    width = good.sd + bad.sd
    return (good.mean * bad.sd + bad.mean * good.sd) / width if width else (good.mean + bad.mean) / 2


def judge_urls(pages: DataFrame, url: str = "url", rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, verdict and url_score."""
    host, path = host_and_path(F.col(url))
    judged = (pages.drop("url_score").withColumns({"host": host, "path": path})
              .withColumn("_ruled", apply_rules(F.col("host"), F.col("path"), rules))
              .withColumn("_target", F.concat("host", "path")))
    labelled = judged.select(F.col("_target").alias("target"), F.col("_ruled.verdict").alias("verdict"))
    scores = written(score_urls(labelled), "url-scores")
    ruled = labelled.distinct().join(scores, "target")
    limit = threshold(ruled)
    spelt = F.when(F.col("url_score") < limit, BLOCK).otherwise(ALLOW) if limit is not None else F.lit(ALLOW)
    return (judged.join(scores.withColumnsRenamed({"target": "_target", "score": "url_score"}), "_target", "left")
            .withColumns({"rule": F.col("_ruled.rule"), "verdict": F.coalesce("_ruled.verdict", spelt)})
            .drop("_target", "_ruled"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is let into the corpus, and which rule said so."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")
