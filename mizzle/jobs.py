"""Registry of all jobs, keyed by name."""

from mizzle.plans import (
    buckets,
    cleaning,
    data_checks,
    evaluation,
    exports,
    features,
    ingestion,
    models,
    profiling,
    registry,
    retraining,
    training,
    training_sets,
)
from mizzle.streaming import forecasts, readings, serving

JOBS = {
    job.__name__: job
    for job in (
        ingestion.ingest_hourly,
        ingestion.time_slice,
        ingestion.dedupe_keep_last,
        ingestion.station_coverage,
        ingestion.missing_hours,
        ingestion.reading_intervals,
        ingestion.arrival_order_check,
        ingestion.head_and_tail,
        exports.archive_period_split,
        exports.archive_gapless_export,
        exports.export_request_json,
        cleaning.impute_hourly_series,
        cleaning.clean_by_interpolation,
        cleaning.flagged_outlier_rows,
        cleaning.incomplete_rows,
        profiling.profile_columns,
        profiling.distinct_counts_approx,
        profiling.describe_features,
        profiling.describe_measures_approx,
        profiling.correlation_matrix,
        profiling.label_counts,
        profiling.yearly_slices,
        data_checks.data_integrity_report,
        data_checks.check_label_variants,
        data_checks.check_unusable_labels,
        data_checks.check_duplicate_rows,
        data_checks.check_mixed_types,
        data_checks.check_string_length,
        data_checks.check_outlier_fences,
        data_checks.check_outlier_samples,
        data_checks.check_conflicting_labels,
        data_checks.check_label_correlation,
        buckets.bucket_inventory,
        buckets.latest_dated_name,
        buckets.extract_bucket_rows,
        buckets.promote_and_compact,
        buckets.reset_buckets,
        buckets.upsert_files_into_archive,
        training_sets.prepare_split_dataset,
        training_sets.rain_rate_by_split,
        training_sets.append_files_to_splits,
        training_sets.split_set_round_trip,
        features.engineer_features,
        features.scaler_fit_per_station,
        features.one_hot_calendar,
        features.model_input_table,
        features.class_weights,
        features.sample_input_example,
        models.fit_logistic_regression,
        models.fit_linear_svm,
        models.fit_station_models,
        models.predict_decision_tree,
        models.predict_random_forest,
        models.predict_kernel_svm,
        models.check_unused_features,
        models.check_weak_segments,
        training.train_and_compare,
        training.two_stage_training,
        training.tracked_training_to_production,
        training.tune_forest,
        training.compare_predictor_sets,
        retraining.retrain_and_deploy,
        evaluation.classification_scores,
        evaluation.confusion_matrix,
        evaluation.score_table,
        evaluation.persistence_by_horizon,
        evaluation.check_train_test_gap,
        evaluation.check_roc_auc,
        evaluation.roc_curve,
        evaluation.check_calibration,
        evaluation.check_prediction_drift,
        evaluation.check_simple_model,
        evaluation.model_validation_report,
        registry.top_runs,
        registry.best_run_per_flow,
        registry.run_log_table,
        registry.register_best_runs,
        registry.version_stages,
        registry.latest_versions,
        registry.version_annotations,
        registry.batch_score_production,
        registry.batch_score_registered,
        registry.apply_registry_requests,
        readings.stream_intake,
        readings.stream_dedupe,
        readings.stream_upsert_readings,
        readings.stream_late_readings,
        readings.stream_gap_fill,
        readings.stream_carry_forward,
        readings.stream_daily_chunks,
        forecasts.stream_score,
        forecasts.stream_model_refresh,
        forecasts.stream_rain_alerts,
        forecasts.stream_label_backfill,
        forecasts.stream_daily_scores,
        serving.stream_production_model,
        serving.stream_forecast_service,
    )
}
