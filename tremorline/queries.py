"""Registry of the CLI's named queries, which take `(spark, data_dir)`, and streaming jobs."""

from tremorline.analytics import (
    aftershocks,
    areas,
    audits,
    charts,
    feed,
    maps,
    places,
    relocations,
    revisions,
    sketches,
    summary,
)
from tremorline.models import (
    anomalies,
    blasts,
    by_position,
    clusters,
    forecast,
    robust_line,
    triggering,
)
from tremorline.plans import (
    catalog,
    daily,
    dashboard,
    extract,
    raw_upkeep,
    transform,
    upkeep,
)
from tremorline.streaming import ingest, monitors, swarms

_QUERIES = (
    extract.extract_feed_snapshots,
    extract.feed_response_validation,
    extract.feature_flatten,
    transform.transform_stage_window,
    transform.stage_backfill,
    upkeep.stage_compaction,
    upkeep.stage_schema_upgrade,
    raw_upkeep.retire_withdrawn_events,
    raw_upkeep.raw_report_repair,
    catalog.catalog_upsert,
    dashboard.dashboard_refresh,
    dashboard.dashboard_all_rows,
    daily.daily_etl_run,
    daily.daily_run_with_dashboard,
    daily.deduplicated_daily_run,
    daily.daily_runs_restart,
    summary.stage_statistics,
    summary.newest_events,
    summary.chart_medians,
    summary.summary_table,
    summary.region_ranking,
    charts.magnitude_histogram,
    charts.daily_count_trend,
    charts.depth_magnitude_scatter,
    charts.depth_magnitude_regression,
    charts.depth_magnitude_density,
    maps.map_heat_points,
    maps.map_heat_layer,
    maps.map_markers,
    maps.map_marker_sample,
    maps.map_cluster_pyramid,
    maps.events_within_radius,
    maps.seismic_zones,
    places.place_parse,
    places.place_components,
    audits.snapshot_coverage,
    audits.raw_quality_profile,
    audits.raw_stage_reconciliation,
    audits.stage_clock_offsets,
    feed.feed_run_completeness,
    feed.network_magnitude_shifts,
    revisions.raw_distinct_events,
    revisions.snapshot_changes,
    revisions.magnitude_revision_history,
    revisions.late_report_lag,
    relocations.link_relocated_reports,
    areas.area_month_rollup,
    areas.strongest_per_area,
    areas.area_daily_trend,
    areas.area_depth_regression,
    areas.magnitude_frequency,
    areas.activity_spike_days,
    areas.quiet_periods,
    areas.energy_release,
    aftershocks.aftershock_counts,
    aftershocks.declustered_catalog,
    aftershocks.aftershock_family_trees,
    aftershocks.aftershock_decay_fit,
    sketches.approx_stage_quantiles,
    sketches.approx_distinct_places,
    sketches.approx_frequent_places,
    robust_line.robust_depth_magnitude_fit,
    clusters.epicentre_clusters,
    by_position.area_from_position,
    by_position.magnitude_estimates,
    blasts.blast_classifier,
    forecast.next_day_count_forecast,
    triggering.triggering_model_fit,
    anomalies.unusual_report_scores,
    ingest.stream_feed_to_raw,
    ingest.stream_snapshot_load,
    ingest.stream_raw_to_stage,
    ingest.stream_current_catalog,
    monitors.stream_daily_counts,
    monitors.stream_sliding_activity,
    monitors.stream_strong_event_alerts,
    monitors.stream_region_statistics,
    monitors.stream_live_map,
    swarms.stream_swarm_sessions,
)

QUERIES = {query.__name__: query for query in _QUERIES}

STREAMS = {
    "feed_to_raw": ingest.FeedToRaw,
    "snapshot_load": ingest.SnapshotLoad,
    "raw_to_stage": ingest.RawToStage,
    "current_catalog": ingest.CurrentCatalog,
    "daily_counts": monitors.DailyCounts,
    "sliding_activity": monitors.SlidingActivity,
    "strong_event_alerts": monitors.StrongEventAlerts,
    "region_statistics": monitors.RegionStatistics,
    "live_map": monitors.LiveMap,
    "swarm_sessions": swarms.SwarmSessions,
}
