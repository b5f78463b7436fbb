"""Registry of jobs that can be run by name. Each takes a SparkSession, its directories and its parameters."""

from lotline.access import audit, roles, statements
from lotline.analytics import (
    allocation,
    backlog,
    causes,
    customers,
    drift,
    lead_times,
    plants,
    promises,
    recalls,
    restatement,
    transit,
    trends,
)
from lotline.estimates import intervals, preview, sketches
from lotline.exports import bi_files
from lotline.layers import bronze, gold, history, silver
from lotline.measures import (
    drill_through,
    kpis,
    pages,
    periods,
    request,
    secured_pages,
    targets,
)
from lotline.models import (
    anomalies,
    forecast,
    miss_risk,
    mix_adjustment,
    release_lag,
    segments,
    shortfall_odds,
)
from lotline.plans import (
    backfill,
    build,
    changed_months,
    compaction,
    kpi_store,
    master_update,
    merge,
    publish,
    recurring_load,
    refresh,
    replay,
)
from lotline.quality import (
    accounting,
    arrivals,
    audits,
    gaps,
    orphans,
    profiles,
    quarantine,
    ranges,
    reconcile,
    rules,
    unconformed,
)
from lotline.sources import deliveries, master
from lotline.streaming import alerts, demand, lake, landing, matching, shipments

JOBS = (
    # Layer builds
    build.raw_to_kpi_end_to_end,
    build.build_bronze_layer,
    build.build_silver_layer,
    build.build_gold_layer,
    master.import_master_data,
    bronze.bronze_ingest,
    silver.silver_customers,
    silver.silver_batches,
    silver.silver_order_lines,
    silver.calendar_dimension,
    gold.gold_order_lines,
    gold.gold_batches,
    history.customer_history,
    # Incremental loads and maintenance
    recurring_load.load_increment,
    refresh.rebuild_gold,
    refresh.refresh_gold,
    refresh.refresh_gold_and_compare,
    merge.merge_late_files,
    changed_months.take_in_late_files,
    master_update.update_master_data,
    master_update.apply_master_revisions,
    replay.repair_and_replay,
    compaction.compact_bronze,
    backfill.backfill_gold,
    publish.publish_gold,
    publish.publish_lake,
    kpi_store.update_kpi_store,
    # Streaming
    landing.follow_landing,
    shipments.follow_shipments,
    demand.follow_weekly_demand,
    matching.follow_matches,
    alerts.follow_overdue_orders,
    lake.follow_lake,
    # Measures, report pages, access control and exports
    kpis.kpi_global,
    kpis.kpi_by_plant,
    kpis.kpi_by_month,
    kpis.kpi_by_business_unit,
    kpis.kpi_cube,
    periods.kpi_period_comparison,
    targets.kpi_against_target,
    request.measure_request,
    statements.query_gold,
    statements.secured_sql_query,
    pages.report_otif_scorecard,
    pages.report_quality_by_plant_family,
    pages.qc_result_breakdown,
    pages.report_cycle_time_trend,
    pages.report_fill_and_backorders,
    pages.report_drill_through,
    pages.report_business_unit_secured,
    secured_pages.report_pages_secured,
    drill_through.drill_through,
    drill_through.drill_through_filter_context,
    roles.role_lines,
    roles.rls_role_lines,
    audit.rls_isolation_audit,
    bi_files.export_measure_files,
    bi_files.export_dimension_files,
    bi_files.export_fact_sample,
    # Data quality
    reconcile.reconcile_measures,
    reconcile.reconcile_by_plant_month,
    unconformed.reconcile_unconformed_raw,
    deliveries.gate_delivery_folder,
    arrivals.check_manifest,
    arrivals.extract_manifest_check,
    arrivals.extract_volume_check,
    arrivals.late_arrival_profile,
    rules.dq_raw_rules,
    rules.dq_star_gate,
    ranges.dq_measure_ranges,
    quarantine.quarantine_order_lines,
    quarantine.quarantine_reason_counts,
    quarantine.quarantine_batches,
    accounting.layer_row_counts,
    accounting.account_for_rows,
    gaps.master_data_gaps,
    orphans.orphan_references,
    profiles.repeated_key_report,
    profiles.extract_column_profile,
    audits.qc_band_audit,
    audits.customer_unit_audit,
    audits.line_batch_conflicts,
    # Analytics
    promises.standard_promise_days,
    promises.promise_lead_what_if,
    promises.promise_lead_calibration,
    promises.otif_against_first_promise,
    transit.kpi_by_lane,
    transit.delivery_eta,
    lead_times.lead_time_percentiles,
    lead_times.delivery_survival_curve,
    causes.otif_miss_causes,
    causes.service_by_batch_quality,
    trends.otif_rolling_trend,
    trends.otif_mix_rate_bridge,
    restatement.otif_restatement,
    backlog.open_backlog_daily,
    backlog.unmet_demand_aging,
    allocation.shortfall_stock_allocation,
    customers.customer_service_ranking,
    customers.customer_miss_streaks,
    customers.kpi_by_unit_at_order_time,
    plants.strained_plant_months,
    plants.batch_load_at_start,
    drift.release_lag_drift_alarms,
    recalls.failed_batch_recall,
    recalls.recall_groups,
    # Estimates and models
    sketches.approx_active_customers,
    sketches.approx_lateness_quantiles,
    sketches.approx_frequent_misses,
    preview.sampled_kpi_preview,
    intervals.otif_confidence_intervals,
    mix_adjustment.cycle_time_effects,
    mix_adjustment.mix_adjusted_otif,
    miss_risk.otif_miss_risk_model,
    release_lag.release_lag_model,
    shortfall_odds.shortfall_odds_fit,
    forecast.demand_forecast,
    segments.customer_segments,
    anomalies.batch_anomaly_scores,
)
