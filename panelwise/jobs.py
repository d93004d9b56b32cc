"""Registry of the jobs available from the CLI, keyed by name."""

from panelwise.plans import (
    benchmark,
    bundles,
    classifiers,
    deliveries,
    monthly,
    panel,
    profiles,
    reach,
    saved_models,
    scores,
    stats_files,
    supply,
    validation,
    vote,
    vote_history,
)
from panelwise.streaming import supply as supply_streams
from panelwise.streaming import updates as update_streams

JOBS = {
    job.__name__: job
    for job in (
        benchmark.training_label_quality,
        benchmark.gender_sweep_report,
        benchmark.age_sweep_report,
        benchmark.sweep_regressions,
        bundles.bundle_quality_report,
        bundles.matched_by_label,
        bundles.bundle_accuracy_box_stats,
        bundles.bundle_accuracy_histogram,
        bundles.coverage_curve,
        bundles.label_mix_by_level,
        bundles.top_trusted_bundles,
        bundles.bundle_rating_refresh,
        supply.supply_record_intake,
        supply.supplied_gender_labels,
        supply.count_bundle_coverage,
        supply.measure_bundle_brackets,
        supply.iterative_bundle_trust,
        supply.age_conflicts,
        supply.unreached_users,
        supply.unrated_supply,
        reach.distinct_reach_curve,
        reach.approx_reach_curve,
        reach.approx_coverage_rollup,
        reach.greedy_bundle_selection,
        vote.infer_age_by_vote,
        vote.monthly_vote_backfill,
        vote.vote_sweep_report,
        vote.vote_threshold_sweep,
        vote.vote_label_mix,
        vote.vote_settings_grid,
        vote.held_out_vote_accuracy,
        vote.rating_refresh_impact,
        vote.bundle_removal_impact,
        vote.age_model_comparison,
        vote.age_propagation,
        vote_history.monthly_rating_cycle,
        vote_history.coverage_loss_causes,
        scores.predicted_labels,
        scores.score_threshold_sweep,
        scores.choose_thresholds,
        scores.balance_gender_thresholds,
        scores.score_ranking_auc,
        scores.approx_score_cutoffs,
        scores.score_calibration,
        scores.calibrated_labels,
        monthly.monthly_profile_build,
        monthly.current_profile_upsert,
        monthly.source_overlap,
        monthly.monthly_age_scorecard,
        monthly.monthly_gender_scorecard,
        monthly.scorecard_run_comparison,
        monthly.profile_threshold_tuning,
        profiles.profile_scorecard,
        profiles.month_over_month_change,
        profiles.label_transitions,
        profiles.profile_confusion_matrix,
        profiles.binary_age_accuracy,
        profiles.profile_coverage_rollup,
        profiles.gender_balance,
        validation.source_validation_report,
        validation.validation_gender_accuracy,
        validation.source_mix,
        validation.weighted_confusion,
        validation.tpr_by_bracket,
        panel.sweep_segment_export,
        panel.vote_segment_export,
        panel.training_label_sample,
        panel.measure_segments,
        panel.panel_reweighting,
        stats_files.stats_row_validation,
        stats_files.report_completeness,
        stats_files.parse_segment_names,
        stats_files.label_by_position,
        stats_files.first_segments,
        stats_files.best_measurements,
        stats_files.segment_age_profiles,
        deliveries.load_stats_files,
        deliveries.load_coverage_files,
        deliveries.load_threshold_count_files,
        classifiers.bundle_tfidf_features,
        classifiers.gender_model,
        classifiers.age_model,
        classifiers.binary_age_model,
        classifiers.user_store_age_model,
        classifiers.supplied_label_age_model,
        classifiers.gender_feature_comparison,
        classifiers.field_aware_model,
        saved_models.train_usage_models,
        saved_models.score_months,
        saved_models.saved_model_scoring,
        supply_streams.stream_age_votes,
        supply_streams.stream_daily_coverage,
        supply_streams.stream_bundle_accuracy,
        update_streams.stream_best_measurements,
        update_streams.stream_profile_updates,
    )
}
