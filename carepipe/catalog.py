"""Catalogue of the jobs: name -> (runner, reference SQL or None).

Every runner takes ``(spark, tables_dir)`` and returns a DataFrame.  The
reference SQL (DuckDB dialect, tables as views under their own names)
states the job's result where it can be stated exactly; tests compare the
two.  ``python -m carepipe`` runs a job from this catalogue.
"""

from __future__ import annotations

from carepipe.plans import daily
from carepipe.plans import dashboard as dash
from carepipe.plans import drift
from carepipe.plans import engineering as eng
from carepipe.plans import event_families as families
from carepipe.plans import events as ev
from carepipe.plans import feature_transform as transform
from carepipe.plans import features
from carepipe.plans import feed
from carepipe.plans import location_views as views
from carepipe.plans import locations as loc
from carepipe.plans import ml_prep
from carepipe.plans import models as mdl
from carepipe.plans import monitoring as mon
from carepipe.plans import monthly
from carepipe.plans import operations
from carepipe.plans import predictions as pred
from carepipe.plans import release
from carepipe.plans import residents
from carepipe.plans import risk_reports as rr
from carepipe.plans import text
from carepipe.plans import unified
from carepipe.plans import upserts as ups
from carepipe.streaming import events as stream
from carepipe.streaming import landing
from carepipe.streaming import online

JOBS = {
    "inspection_history_stats": (loc.run_inspection_history_stats, loc.INSPECTION_HISTORY_STATS_SQL),
    "report_intervals": (loc.run_report_intervals, loc.REPORT_INTERVALS_SQL),
    "provider_context": (loc.run_provider_context, loc.PROVIDER_CONTEXT_SQL),
    "regional_context": (loc.run_regional_context, loc.REGIONAL_CONTEXT_SQL),
    "service_complexity": (loc.run_service_complexity, loc.SERVICE_COMPLEXITY_SQL),
    "provider_network_stats": (loc.run_provider_network_stats, loc.PROVIDER_NETWORK_STATS_SQL),
    "regional_statistics": (loc.run_regional_statistics, loc.REGIONAL_STATISTICS_SQL),
    "rating_distribution": (loc.run_rating_distribution, loc.RATING_DISTRIBUTION_SQL),
    "proactive_features": (loc.run_proactive_features, loc.PROACTIVE_FEATURES_SQL),
    "location_quality_validation": (loc.run_location_quality_validation, loc.LOCATION_QUALITY_VALIDATION_SQL),
    "location_risk_score": (loc.run_location_risk_score, loc.LOCATION_RISK_SCORE_SQL),
    "required_fields_split": (loc.run_required_fields_split, loc.REQUIRED_FIELDS_SPLIT_SQL),
    "care_home_flags": (loc.run_care_home_flags, loc.CARE_HOME_FLAGS_SQL),
    "check_training_data": (loc.run_check_training_data, loc.CHECK_TRAINING_DATA_SQL),
    "location_normalise": (loc.run_location_normalise, loc.LOCATION_NORMALISE_SQL),
    "geographic_features": (loc.run_geographic_features, loc.GEOGRAPHIC_FEATURES_SQL),
    "domain_rating_stats": (loc.run_domain_rating_stats, loc.DOMAIN_RATING_STATS_SQL),
    "location_latest_known_values": (loc.run_location_latest_known_values, loc.LOCATION_LATEST_KNOWN_VALUES_SQL),
    "table_freshness": (mon.run_table_freshness, mon.TABLE_FRESHNESS_SQL),
    "daily_record_minimum": (mon.run_daily_record_minimum, mon.DAILY_RECORD_MINIMUM_SQL),
    "update_counts": (mon.run_update_counts, mon.UPDATE_COUNTS_SQL),
    "quality_metrics": (mon.run_quality_metrics, mon.QUALITY_METRICS_SQL),
    "duplicate_counts": (mon.run_duplicate_counts, mon.DUPLICATE_COUNTS_SQL),
    "staging_check": (mon.run_staging_check, mon.STAGING_CHECK_SQL),
    "coverage_status": (mon.run_coverage_status, mon.COVERAGE_STATUS_SQL),
    "field_completeness": (mon.run_field_completeness, mon.FIELD_COMPLETENESS_SQL),
    "issue_frequency": (mon.run_issue_frequency, mon.ISSUE_FREQUENCY_SQL),
    "etl_statistics": (mon.run_etl_statistics, mon.ETL_STATISTICS_SQL),
    "identifier_validation": (mon.run_identifier_validation, mon.IDENTIFIER_VALIDATION_SQL),
    "ingestion_report": (mon.run_ingestion_report, mon.INGESTION_REPORT_SQL),
    "classification_metrics": (pred.run_classification_metrics, pred.CLASSIFICATION_METRICS_SQL),
    "confusion_matrix": (pred.run_confusion_matrix, pred.CONFUSION_MATRIX_SQL),
    "deploy_gate": (pred.run_deploy_gate, pred.DEPLOY_GATE_SQL),
    "at_risk_auc": (pred.run_at_risk_auc, pred.AT_RISK_AUC_SQL),
    "best_f1_threshold": (pred.run_best_f1_threshold, pred.BEST_F1_THRESHOLD_SQL),
    "rating_vote_predictions": (pred.run_rating_vote_predictions, pred.RATING_VOTE_PREDICTIONS_SQL),
    "prediction_accuracy_daily": (pred.run_prediction_accuracy_daily, pred.PREDICTION_ACCURACY_DAILY_SQL),
    "high_risk_alerts": (pred.run_high_risk_alerts, pred.HIGH_RISK_ALERTS_SQL),
    "rating_trend_direction": (pred.run_rating_trend_direction, pred.RATING_TREND_DIRECTION_SQL),
    "archive_old_predictions": (pred.run_archive_old_predictions, pred.ARCHIVE_OLD_PREDICTIONS_SQL),
    "point_in_time_features": (pred.run_point_in_time_features, pred.POINT_IN_TIME_FEATURES_SQL),
    "daily_risk_summary": (rr.run_daily_risk_summary, rr.DAILY_RISK_SUMMARY_SQL),
    "high_risk_locations": (rr.run_high_risk_locations, rr.HIGH_RISK_LOCATIONS_SQL),
    "regional_risk_trends": (rr.run_regional_risk_trends, rr.REGIONAL_RISK_TRENDS_SQL),
    "risk_factor_frequency": (rr.run_risk_factor_frequency, rr.RISK_FACTOR_FREQUENCY_SQL),
    "weekly_risk_report": (rr.run_weekly_risk_report, None),
    "risk_score_drift": (rr.run_risk_score_drift, rr.RISK_SCORE_DRIFT_SQL),
    "retraining_triggers": (rr.run_retraining_triggers, rr.RETRAINING_TRIGGERS_SQL),
    "training_features": (features.run_training_features, features.TRAINING_FEATURES_SQL),
    "incident_metrics_daily": (dash.run_incident_metrics_daily, dash.INCIDENT_METRICS_DAILY_SQL),
    "staffing_metrics": (dash.run_staffing_metrics, dash.STAFFING_METRICS_SQL),
    "care_quality_daily_score": (dash.run_care_quality_daily_score, dash.CARE_QUALITY_DAILY_SCORE_SQL),
    "daily_metrics_collection": (dash.run_daily_metrics_collection, None),
    "incident_risk_features": (dash.run_incident_risk_features, dash.INCIDENT_RISK_FEATURES_SQL),
    "operational_metrics": (dash.run_operational_metrics, dash.OPERATIONAL_METRICS_SQL),
    "care_plan_metrics": (dash.run_care_plan_metrics, dash.CARE_PLAN_METRICS_SQL),
    "staff_performance": (dash.run_staff_performance, dash.STAFF_PERFORMANCE_SQL),
    "engagement_metrics": (dash.run_engagement_metrics, dash.ENGAGEMENT_METRICS_SQL),
    "entity_summary": (dash.run_entity_summary, dash.ENTITY_SUMMARY_SQL),
    "temporal_stability": (dash.run_temporal_stability, dash.TEMPORAL_STABILITY_SQL),
    "event_stream_features": (ev.run_event_stream_features, ev.EVENT_STREAM_FEATURES_SQL),
    "event_dead_letters": (ev.run_event_dead_letters, ev.EVENT_DEAD_LETTERS_SQL),
    "event_time_features": (ev.run_event_time_features, ev.EVENT_TIME_FEATURES_SQL),
    "event_windows_5min": (ev.run_event_windows_5min, ev.EVENT_WINDOWS_5MIN_SQL),
    "sliding_window_risk": (ev.run_sliding_window_risk, ev.SLIDING_WINDOW_RISK_SQL),
    "hourly_feature_stats": (ev.run_hourly_feature_stats, ev.HOURLY_FEATURE_STATS_SQL),
    "location_risk_summary_24h": (ev.run_location_risk_summary_24h, ev.LOCATION_RISK_SUMMARY_24H_SQL),
    "recent_hotspots": (ev.run_recent_hotspots, ev.RECENT_HOTSPOTS_SQL),
    "latest_realtime_features": (ev.run_latest_realtime_features, ev.LATEST_REALTIME_FEATURES_SQL),
    "events_by_hour_of_day": (ev.run_events_by_hour_of_day, ev.EVENTS_BY_HOUR_OF_DAY_SQL),
    "message_error_monitor": (ev.run_message_error_monitor, ev.MESSAGE_ERROR_MONITOR_SQL),
    "location_feed_parse": (feed.run_location_feed_parse, feed.LOCATION_FEED_PARSE_SQL),
    "staging_day_load": (feed.run_staging_day_load, feed.STAGING_DAY_LOAD_SQL),
    "feed_resume_new_ids": (feed.run_feed_resume_new_ids, feed.FEED_RESUME_NEW_IDS_SQL),
    "batch_location_etl": (feed.run_batch_location_etl, None),
    "location_upsert": (ups.run_location_upsert, ups.LOCATION_UPSERT_SQL),
    "provider_upsert": (ups.run_provider_upsert, ups.PROVIDER_UPSERT_SQL),
    "ml_features_daily": (ups.run_ml_features_daily, ups.ML_FEATURES_DAILY_SQL),
    "temporal_split": (ml_prep.run_temporal_split, ml_prep.TEMPORAL_SPLIT_SQL),
    "stratified_split": (ml_prep.run_stratified_split, None),
    "standard_scale": (ml_prep.run_standard_scale, ml_prep.STANDARD_SCALE_SQL),
    "median_impute": (ml_prep.run_median_impute, ml_prep.MEDIAN_IMPUTE_SQL),
    "label_encode": (ml_prep.run_label_encode, ml_prep.LABEL_ENCODE_SQL),
    "train_at_risk_classifier": (mdl.run_train_at_risk_classifier, None),
    "train_rating_classifier": (mdl.run_train_rating_classifier, None),
    "cross_validate_models": (mdl.run_cross_validate_models, None),
    "feature_importance": (mdl.run_feature_importance, None),
    "batch_risk_scoring": (mdl.run_batch_risk_scoring, None),
    "risk_explanations": (mdl.run_risk_explanations, None),
    "select_k_best": (mdl.run_select_k_best, None),
    "dashboard_features": (dash.run_dashboard_features, dash.DASHBOARD_FEATURES_SQL),
    "align_features": (dash.run_align_features, dash.ALIGN_FEATURES_SQL),
    "event_windows_early_firing": (stream.run_event_windows_early_firing, stream.EARLY_FIRING_PANES_SQL),
    "stream_location_etl": (stream.run_stream_location_etl, None),
    "tfidf_text_features": (text.run_tfidf_text_features, None),
    "permutation_importance": (mdl.run_permutation_importance, None),
    "location_engineered_features": (eng.run_location_engineered_features, eng.LOCATION_ENGINEERED_FEATURES_SQL),
    "feature_range_report": (eng.run_feature_range_report, eng.FEATURE_RANGE_REPORT_SQL),
    "feature_summary": (eng.run_feature_summary, eng.FEATURE_SUMMARY_SQL),
    "provider_features": (eng.run_provider_features, eng.PROVIDER_FEATURES_SQL),
    "prediction_risk_levels": (eng.run_prediction_risk_levels, eng.PREDICTION_RISK_LEVELS_SQL),
    "data_quality_severity": (eng.run_data_quality_severity, eng.DATA_QUALITY_SEVERITY_SQL),
    "scoring_vectors": (eng.run_scoring_vectors, None),
    "training_ready": (features.run_training_ready, features.TRAINING_READY_SQL),
    "care_home_monitoring": (views.run_care_home_monitoring, views.CARE_HOME_MONITORING_SQL),
    "location_model_extract": (views.run_location_model_extract, views.LOCATION_MODEL_EXTRACT_SQL),
    "location_change_history": (views.run_location_change_history, views.LOCATION_CHANGE_HISTORY_SQL),
    "provider_location_links": (views.run_provider_location_links, views.PROVIDER_LOCATION_LINKS_SQL),
    "saved_feature_transform": (transform.run_saved_feature_transform, transform.SAVED_FEATURE_TRANSFORM_SQL),
    "feature_drift": (drift.run_feature_drift, drift.FEATURE_DRIFT_SQL),
    "score_contributions": (mdl.run_score_contributions, None),
    "retrain_and_release": (release.run_retrain_and_release, None),
    "batch_rating_prediction": (release.run_batch_rating_prediction, None),
    "resident_watchlist": (residents.run_resident_watchlist, residents.RESIDENT_WATCHLIST_SQL),
    "message_ingest": (landing.run_message_ingest, landing.MESSAGE_INGEST_SQL),
    "operations_training_set": (operations.run_operations_training_set, operations.OPERATIONS_TRAINING_SET_SQL),
    "daily_refresh": (daily.run_daily_refresh, daily.DAILY_REFRESH_SQL),
    "online_feature_values": (online.run_online_feature_values, online.ONLINE_FEATURE_VALUES_SQL),
    "monthly_home_summary": (monthly.run_monthly_home_summary, monthly.MONTHLY_HOME_SUMMARY_SQL),
    "event_family_fields": (families.run_event_family_fields, families.EVENT_FAMILY_FIELDS_SQL),
    "unified_features": (unified.run_unified_features, unified.UNIFIED_FEATURES_SQL),
}


def runner(name: str):
    return JOBS[name][0]


def reference_sql(name: str):
    return JOBS[name][1]
