"""Damaged and unusual input lines, all made up for the test."""

import pytest
from pyspark.sql import functions as F

from flowlens.functions.columns import with_json_object
from flowlens.operators import models
from flowlens.plans.training import in_training_layout
from flowlens.sources import connections, exports, metric_docs, prediction_log

ROW = '{"captured_at": "2026-03-02T00:00:00.123456789+00:00", "src_ip": "10.0.0.1", "prediction": 1, "sport": 80}'


def test_log_lines_hold_one_object(spark, scratch):
    bad = [ROW + "]}", ROW + '],"b":[1', ROW + "]", ROW + ",1", ROW + ROW, ROW + " " + ROW, ROW + "}", ROW + "]", ROW + ",", ROW[:-4], "[1]", "3", "null", ROW + "x"]
    lines = spark.createDataFrame(list(enumerate([ROW, f" {ROW} ", *bad, "", None])), "line_id long, line string")
    status = [r.status for r in prediction_log.classify_log_lines(lines).orderBy("line_id").collect()]
    assert status == ["row", "row"] + ["broken"] * len(bad) + ["blank", "blank"]
    row = prediction_log.parse_log_lines(lines).first()
    assert (row.captured_at.microsecond, row.prediction, row.verdict, row.sport) == (123456, 1, "attack", 80)
    lines.where("line is not null").select("line").coalesce(1).write.text(scratch + "/log")
    assert prediction_log.read_json_log(spark, scratch + "/log").count() == 2


def test_unusual_log_lines_are_rows(spark):
    lines = {ROW.replace('"prediction": 1', '"prediction": 0, "prediction": 1'): ("10.0.0.1", 1),
             ROW.replace("10.0.0.1", "a:NaN,b"): ("a:NaN,b", 1),
             ROW.replace("10.0.0.1", 'a\\": NaN, \\\\'): ('a": NaN, \\', 1),
             ROW.replace('"prediction": 1', '"prediction": -Infinity'): ("10.0.0.1", None)}
    found = prediction_log.parse_log_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    assert [(r.src_ip, r.prediction) for r in found.orderBy("line_id").collect()] == list(lines.values())


@pytest.mark.parametrize("value", ['"1"', "1.5", "true", "null", "99999999999", "{}"])
def test_log_integers_are_integers(spark, value):
    line = ROW.replace('"prediction": 1', f'"prediction": {value}')
    row = prediction_log.parse_log_lines(spark.createDataFrame([(1, line)], "line_id long, line string")).first()
    assert row.prediction is None and row.verdict is None and row.sport == 80


def test_each_text_is_parsed_once(spark):
    parsed = with_json_object(spark.createDataFrame([('{"a": 1}',)], "line string"), F.col("line"), "value")
    assert parsed.columns == ["line", "value"]
    assert parsed._jdf.queryExecution().analyzed().toString().count("try_parse_json(") == 1


def test_metric_documents(spark):
    body = '{"forest": {"auc": %s, "accuracy": 1, "confusion_matrix": {"tp": 3, "fp": "4"}}}'
    bodies = [body % "0.5", body % '"NaN"', body % "NaN", (body % "0.5") * 2, body % "0.5" + "x",
              body % "0.5" + "]}", body % "0.5" + '],"b":[1']
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    rows = metric_docs.explode_document(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.auc, r.accuracy, r.tp, r.fp) for r in rows] == [
        (0, 0.5, 1.0, 3, None), (1, None, 1.0, 3, None), (2, None, 1.0, 3, None)]


def test_connection_lines(spark):
    fields = ["0", "tcp", "http", "SF", "1", "2", "0", "0", "0"] + ["0.00"] * 32 + ["normal", "21"]
    line = lambda **new: ",".join(new.get(f"f{i}", f) for i, f in enumerate(fields))
    cases = {line(): "valid", line(f2='ab"c'): "valid", line(f2='"http'): "bad_value", line(f2='"a,b"'): "valid",
             line(f2='"' + "x" * 20_000 + '"'): "valid", line(f6="99999999999"): "bad_value", line(f4="x"): "bad_value",
             line(f9=""): "valid", line() + ",1": "field_count", line(f42="21,"): "field_count", "a": "field_count",
             "": "empty"}
    lines = spark.createDataFrame([(i, "train", text) for i, text in enumerate(cases)],
                                  "line_id long, source_file string, line string")
    rows = connections.classify_connection_lines(lines).orderBy("line_id").collect()
    assert [r.status for r in rows if not r.line.startswith('0,tcp,"http,')] == [
        s for text, s in cases.items() if not text.startswith('0,tcp,"http,')]
    assert [rows[1].service, rows[3].service, len(rows[4].service)] == ['ab"c', "a,b", 20_000]
    assert rows[2].status != "valid"


def test_history_csv_keeps_every_text(spark, scratch):
    texts = ["  http ", "", None, 'a "b", c', "two\nlines", "plain"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, service string").selectExpr(
        "line_id", "timestamp_micros(line_id) captured_at", "'10.0.0.1' src_ip", "null dst_ip", "1 sport", "2 dport",
        "'tcp' protocol_type", "service", "'SF' flag", "1 prediction", "'attack' verdict")
    exports.write_history_csv(rows, scratch + "/history")
    assert [r.service for r in exports.read_history_csv(spark, scratch + "/history").collect()] == texts[::-1]


def test_forest_does_not_depend_on_the_input_layout(spark):
    from pyspark.ml.feature import VectorAssembler
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.range(3000).selectExpr(
        "id line_id", "pmod(hash(id), 100) a", "pmod(hash(id, 1), 100) b",
        "cast(pmod(hash(id, 2), 100) + pmod(hash(id), 100) > 100 as int) label"))
    found = []
    for partitions in (1, 7):
        train = in_training_layout(rows.repartition(partitions))
        model = models.random_forest().setNumTrees(5).fit(train)
        found.append([tuple(r) for r in models.scored_columns(model.transform(rows)).orderBy("line_id")
                      .select("line_id", "prediction", "probability_attack").collect()])
    assert found[0] == found[1]
