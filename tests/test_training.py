"""Connection records, split, preprocessing and the two classifiers."""

import os
import re

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from flowlens.operators import features as feat
from flowlens.plans import training as jobs
from flowlens.schemas import CONTENT_FEATURES, HISTORY_FEATURES
from flowlens.sources import connections as cio
from tests.conftest import assert_same


def record(service="http", label="normal", src_bytes="100", extra=()):
    fields = ["0", "tcp", service, "SF", src_bytes, "0", "0", "0", "0"] + ["0"] * 32 + [label, "20"]
    return ",".join(list(fields) + list(extra))


def lines(spark, texts, source="train"):
    return spark.createDataFrame([(i, source, t) for i, t in enumerate(texts, start=1)],
                                 "line_id long, source_file string, line string")


def test_layout_checks(spark):
    texts = [record(), record(service='"ht,tp"'), record(extra=["x"]), ",".join(record().split(",")[:-1]),
             record(src_bytes="12a"), "", record(label=""), record(src_bytes="")]
    df = lines(spark, texts)
    c = {r["line_id"]: r for r in cio.classify_connection_lines(df).collect()}
    assert [c[i]["status"] for i in range(1, 9)] == ["valid", "valid", "field_count", "field_count",
                                                     "bad_value", "empty", "valid", "valid"]
    assert c[2]["service"] == "ht,tp" and c[3]["fields"] == 44 and c[4]["fields"] == 42
    assert c[7]["raw_label"] is None and c[8]["src_bytes"] is None
    rejects = cio.connection_rejects(df).collect()
    assert sorted(r["line_id"] for r in rejects) == [3, 4, 5]


@pytest.mark.parametrize("further", [None, HISTORY_FEATURES, CONTENT_FEATURES + HISTORY_FEATURES])
def test_reading_records_stays_compiled(spark, capsys, further):
    """The JVM leaves functions of over 8,000 bytes uncompiled, which makes reading three to five times slower."""
    cio.parse_connections(lines(spark, [record()]), further=further).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_further_features_by_position(spark):
    """Made-up records: each further field holds its own position, quoted, with an exponent or empty."""
    names = CONTENT_FEATURES + HISTORY_FEATURES
    fields = record().split(",")
    fields[9:41] = [str(i) for i in range(9, 41)]
    fields[9], fields[10], fields[11], fields[12] = '"9"', "1e1", "", '""'
    out = cio.parse_connections(lines(spark, [",".join(fields)]), further=names).first()
    assert [out[n] for n in names] == [9.0, 10.0, None, None, *[float(i) for i in range(13, 41)]]


@pytest.mark.parametrize("raw,label", [("normal", 0), ("Normal", 1), ("normal.", 1), (" normal", 1),
                                       ("smurf", 1), ("", 1)])
def test_binary_label(spark, raw, label):
    out = cio.parse_connections(lines(spark, [record(label=raw)])).first()
    assert out["label"] == label


def test_split_depends_only_on_key(spark, small_dir):
    rows = jobs.connection_csv_scan(spark, small_dir)
    a = feat.assign_split(rows).select("line_id", "split").collect()
    b = feat.assign_split(rows.repartition(5).orderBy(F.rand(1))).select("line_id", "split").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert 0.7 < share < 0.9


def test_category_index_hand_case(spark):
    train = spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "protocol_type string")
    table = {r["value"]: r["index"] for r in feat.category_index_table(train, ["protocol_type"]).collect()}
    assert table == {"z": 0.0, "a": 1.0, "b": 2.0}
    model = StringIndexer(inputCol="protocol_type", outputCol="i", handleInvalid="keep").fit(train)
    probe = spark.createDataFrame([("z",), ("a",), ("b",), ("q",), (None,)], "protocol_type string")
    assert [r["i"] for r in model.transform(probe).collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_constant_column_scales_to_zero(spark):
    texts = [record(service=s, src_bytes=str(b)) for s, b in [("http", 5), ("smtp", 9), ("http", 1)] * 20]
    rows = feat.assign_split(cio.parse_connections(lines(spark, texts))).withColumn("split", F.lit("train"))
    prep = jobs.fit_preprocessing(rows)
    probe = rows.withColumn("land", F.lit(1))
    vectors = [r["features"].toArray() for r in prep.transform(probe).collect()]
    assert all(v[6] == 0.0 for v in vectors)


@pytest.mark.parametrize("name", ["connection_csv_scan", "connection_line_rejects", "train_test_split",
                                  "category_index"])
def test_matches_sql_statement(spark, small_dir, duck, name):
    assert_same(getattr(jobs, name)(spark, small_dir), duck, getattr(jobs, name.upper() + "_SQL"))


def test_scaler_statistics_match_sample_std(spark, small_dir):
    stats = {r["feature"]: r["std"] for r in jobs.scaler_statistics(spark, small_dir).collect()}
    rows = jobs.split_records(spark, small_dir).filter(F.col("split") == "train")
    rows = feat.complete_rows(rows)
    want = rows.agg(*[F.stddev_samp(c).alias(c) for c in ["duration", "src_bytes", "dst_bytes", "urgent"]]).first()
    for c in ["duration", "src_bytes", "dst_bytes", "urgent"]:
        assert stats[c] == pytest.approx(want[c] or 0.0)
    feats = jobs.preprocess_features(spark, small_dir).first()["features"]
    assert len(feats) == 9


def test_models_train_score_and_round_trip(spark, small_dir):
    report = {r["model"]: r for r in jobs.connection_model_training(spark, small_dir).collect()}
    assert set(report) == {"random_forest", "logistic_regression"}
    holdout = feat.complete_rows(jobs.split_records(spark, small_dir).filter("split = 'holdout'")).count()
    for r in report.values():
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == holdout
        assert r["weightedRecall"] == pytest.approx(r["accuracy"])
    trip = jobs.model_round_trip(spark, small_dir)
    assert trip.count() == holdout
    assert trip.filter("prediction_before <> prediction_after OR probability_before <> probability_after").count() == 0
    rf = jobs.random_forest_training(spark, small_dir)
    assert rf.filter("probability_attack < 0 OR probability_attack > 1").count() == 0
    assert rf.filter("(probability_attack > 0.5) <> (prediction = 1.0)").count() == 0
    check = jobs.holdout_batch_check(spark, small_dir).first()
    test_rows = jobs.connection_csv_scan(spark, small_dir, "test").count()
    assert check["tp"] + check["fp"] + check["tn"] + check["fn"] == test_rows


@pytest.mark.skipif(not os.path.isdir(os.path.join(os.environ.get("TEST_DATA_DIR", ""), "sf0.1")),
                    reason="needs the sf0.1 tables")
def test_accuracy_floors(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    report = {r["model"]: r for r in jobs.connection_model_training(spark, folder).collect()}
    holdout = jobs.random_forest_training(spark, folder)
    labels = holdout.groupBy("label").count().collect()
    majority = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    assert report["random_forest"]["accuracy"] >= 0.80
    assert report["random_forest"]["accuracy"] >= majority + 0.15
    assert report["logistic_regression"]["accuracy"] >= majority + 0.05


def test_raw_csv_files_read_like_the_line_table(spark, small_dir, scratch):
    table = cio.read_connection_lines(spark, f"{small_dir}/connection_lines.parquet").filter("source_file = 'test'")
    folder = f"{scratch}/kdd"
    os.makedirs(folder)
    with open(f"{folder}/test.txt", "w", encoding="utf-8") as fh:
        for row in table.orderBy("line_id").collect():
            fh.write(row["line"] + "\n")
    raw = cio.read_connection_text(spark, folder, "test")
    assert raw.count() == table.count()
    cols = ["duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land",
            "wrong_fragment", "urgent", "raw_label", "label"]
    got = sorted(map(tuple, cio.parse_connections(raw, "test").select(*cols).collect()), key=repr)
    want = sorted(map(tuple, cio.parse_connections(table, "test").select(*cols).collect()), key=repr)
    assert got == want
