"""Named batch jobs, each a function of (spark, data folder) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans import detection, evaluation, flows, history, monitoring, scoring, training

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    # packets and flows
    "packet_admission": flows.packet_admission,
    "packet_admission_report": flows.packet_admission_report,
    "flow_sessions": flows.flow_sessions,
    "flow_tcp_counters": flows.flow_tcp_counters,
    "flow_assembly_batch": flows.flow_assembly_batch,
    "two_way_flows": flows.two_way_flows,
    "service_flag_matrix": flows.service_flag_matrix,
    "flow_state_timeline": flows.flow_state_timeline,
    "flow_json_export": flows.flow_json_export,
    # verdict log
    "prediction_log_scan": monitoring.prediction_log_scan,
    "prediction_log_quality": monitoring.prediction_log_quality,
    "latest_predictions": monitoring.latest_predictions,
    "attack_summary": monitoring.attack_summary,
    "verdicts_per_minute": monitoring.verdicts_per_minute,
    "verdicts_per_bucket": monitoring.verdicts_per_bucket,
    "verdicts_by_protocol": monitoring.verdicts_by_protocol,
    "recent_flows": monitoring.recent_flows,
    "attack_breakdown": monitoring.attack_breakdown,
    "top_attack_sources": monitoring.top_attack_sources,
    "service_attack_rates": monitoring.service_attack_rates,
    "distinct_protocols": monitoring.distinct_protocols,
    "history_filter": monitoring.history_filter,
    "ip_search": monitoring.ip_search,
    "history_match_count": monitoring.history_match_count,
    "history_csv_export": monitoring.history_csv_export,
    "attack_rate_timeline": monitoring.attack_rate_timeline,
    "live_dashboard_refresh": monitoring.live_dashboard_refresh,
    # evaluation
    "confusion_matrix": evaluation.confusion_matrix,
    "roc_auc": evaluation.roc_auc,
    "roc_auc_binned": evaluation.roc_auc_binned,
    "evaluation_report": evaluation.evaluation_report,
    "prediction_preview": evaluation.prediction_preview,
    "metrics_store": evaluation.metrics_store,
    "model_comparison": evaluation.model_comparison,
    "metrics_long": evaluation.metrics_long,
    "metrics_document_write": evaluation.metrics_document_write,
    # training
    "connection_csv_scan": training.connection_csv_scan,
    "connection_line_rejects": training.connection_line_rejects,
    "train_test_split": training.train_test_split,
    "category_index": training.category_index,
    "scaler_statistics": training.scaler_statistics,
    "preprocess_features": training.preprocess_features,
    "random_forest_training": training.random_forest_training,
    "logistic_regression_training": training.logistic_regression_training,
    "model_round_trip": training.model_round_trip,
    "connection_model_training": training.connection_model_training,
    "holdout_batch_check": training.holdout_batch_check,
    # scoring
    "flow_line_rejects": scoring.flow_line_rejects,
    "flow_records": scoring.valid_flows,
    "flow_batch_scoring": scoring.flow_batch_scoring,
    "packet_to_verdict_batch": scoring.packet_to_verdict_batch,
    # history and detection
    "connection_history_features": history.connection_history_features,
    "history_aware_scoring": history.history_aware_scoring,
    "verdict_history": monitoring.verdict_history,
    "attack_incidents": monitoring.attack_incidents,
    "live_feature_drift": detection.live_feature_drift,
    "full_model_training": detection.full_model_training,
    "attack_type_detection": detection.attack_type_detection,
    "beacon_detection": history.beacon_detection,
    "alarm_threshold_choice": detection.alarm_threshold_choice,
    "attack_kind_scoring": detection.attack_kind_scoring,
    "anomaly_clusters": detection.anomaly_clusters,
}
