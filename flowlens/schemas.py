"""Fixed schemas of every table flowlens reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Decoded packet headers, one row per captured frame.
PACKET_SCHEMA = T.StructType([
    T.StructField("packet_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("sport", T.IntegerType()),
    T.StructField("dport", T.IntegerType()),
    T.StructField("transport", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("mf", T.BooleanType()),
    T.StructField("syn", T.BooleanType()),
    T.StructField("fin", T.BooleanType()),
    T.StructField("rst", T.BooleanType()),
    T.StructField("ack", T.BooleanType()),
    T.StructField("urg", T.BooleanType()),
])

TCP_BITS = ["syn", "fin", "rst", "ack", "urg"]

# The directed flow key: sender endpoint, receiver endpoint, protocol.
FLOW_KEY = ["src_ip", "sport", "dst_ip", "dport", "protocol"]

# The nine connection features in table order.
BASIC_FEATURES = ["duration", "protocol_type", "service", "flag", "src_bytes",
                  "dst_bytes", "land", "wrong_fragment", "urgent"]

# The 14 fields of a flow record as sensors hand it to the scorer.
FLOW_RECORD_FIELDS = [
    ("duration", T.DoubleType()),
    ("protocol_type", T.StringType()),
    ("service", T.StringType()),
    ("flag", T.StringType()),
    ("src_bytes", T.DoubleType()),
    ("dst_bytes", T.DoubleType()),
    ("land", T.IntegerType()),
    ("wrong_fragment", T.IntegerType()),
    ("urgent", T.IntegerType()),
    ("src_ip", T.StringType()),
    ("dst_ip", T.StringType()),
    ("sport", T.IntegerType()),
    ("dport", T.IntegerType()),
    ("captured_at", T.StringType()),
]
FLOW_RECORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FLOW_RECORD_FIELDS])

# Flow table columns (captured_at as a timestamp, plus the flow id).
FLOW_COLUMNS = ["flow_id", "duration", "protocol_type", "service", "flag", "src_bytes",
                "dst_bytes", "land", "wrong_fragment", "urgent", "src_ip", "dst_ip",
                "sport", "dport", "captured_at"]

# Numeric features a record must carry to be scored.
REQUIRED_NUMERIC = ["duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent"]

# Rows of the verdict log after parsing.
LOG_COLUMNS = ["line_id", "captured_at", "src_ip", "dst_ip", "sport", "dport",
               "protocol_type", "service", "flag", "prediction", "verdict"]
LOG_TEXT_FIELDS = ["captured_at", "src_ip", "dst_ip", "sport", "dport", "protocol_type",
                   "service", "flag", "prediction"]
LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("sport", T.IntegerType()),
    T.StructField("dport", T.IntegerType()),
    T.StructField("protocol_type", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("verdict", T.StringType()),
])

# Labelled connection records: 43 positional CSV fields.
CONNECTION_FIELD_COUNT = 43
CONNECTION_COLUMNS = ["line_id", "duration", "protocol_type", "service", "flag", "src_bytes",
                      "dst_bytes", "land", "wrong_fragment", "urgent", "raw_label", "label"]

# Feature vector order used by the models: three category indices, then six numerics.
VECTOR_ORDER = ["protocol_type_idx", "service_idx", "flag_idx", "duration", "src_bytes",
                "dst_bytes", "land", "wrong_fragment", "urgent"]
CATEGORICAL = ["protocol_type", "service", "flag"]
NUMERIC = ["duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent"]

# What a labelled record says about the content of its connection (fields 9 to 21).
CONTENT_FEATURES = ["hot", "num_failed_logins", "logged_in", "num_compromised", "root_shell", "su_attempted",
                    "num_root", "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
                    "is_host_login", "is_guest_login"]
# What it says about earlier connections to the same host or service (fields 22 to 40).
HISTORY_FEATURES = ["count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
                    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count",
                    "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
                    "dst_host_srv_diff_host_rate", "dst_host_serror_rate", "dst_host_srv_serror_rate",
                    "dst_host_rerror_rate", "dst_host_srv_rerror_rate"]

# Evaluation metrics of one model.
METRIC_NAMES = ["auc", "accuracy", "f1", "weightedPrecision", "weightedRecall"]
CONFUSION_CELLS = ["tp", "fp", "tn", "fn"]
METRICS_DOC_SCHEMA = T.MapType(T.StringType(), T.StructType(
    [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]
    + [T.StructField("confusion_matrix", T.StructType(
        [T.StructField(c, T.LongType()) for c in CONFUSION_CELLS]))]))

# Timestamp text as sensors and exports write it: ISO-8601, six fraction digits, offset.
ISO_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
# Accepted on read: ISO-8601 with offset, with or without a fraction.
ISO_READ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
