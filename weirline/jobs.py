"""Registry of the streaming and batch jobs that can be run by name."""

from weirline.models import faults, forecast, profiles, rating_curves
from weirline.plans import (
    audits,
    backfill,
    balances,
    history,
    loads,
    messages,
    network,
    rebuild,
    registry,
    sensors,
    sketches,
    topics,
)
from weirline.streaming import alerts, changelogs, feeds, hours, station_app, tables

STREAM_JOBS = (
    station_app.station_app_stream,
    station_app.stage_metrics_stream,
    feeds.flow_feed_stream,
    feeds.high_ph_feed_stream,
    feeds.measurement_dedup_stream,
    tables.flow_balance_stream,
    tables.registry_table_stream,
    tables.balance_table_stream,
    tables.balance_registry_join_stream,
    changelogs.flow_balance_changelog_stream,
    changelogs.enriched_updates_stream,
    hours.flow_hourly_stream,
    hours.flow_hourly_closing_stream,
    hours.high_ph_flow_hours_stream,
    alerts.high_ph_alerts_stream,
    alerts.high_ph_sessions_stream,
    alerts.silent_stations_stream,
)

BATCH_JOBS = (
    rebuild.station_app_rebuild,
    messages.measurement_decode,
    messages.registry_decode,
    messages.balance_decode,
    messages.record_quarantine,
    messages.measurement_split,
    messages.balance_messages,
    messages.enriched_messages,
    balances.flow_balance,
    balances.flow_balance_changelog,
    balances.flow_balance_deduplicated,
    balances.balance_by_type,
    balances.balance_daily_snapshots,
    balances.balance_latest,
    balances.enriched_balance,
    balances.enriched_changelog,
    registry.registry_latest,
    registry.registry_history,
    registry.registry_location_check,
    registry.high_ph_location_asof,
    loads.balance_merge,
    loads.registry_merge,
    loads.measurement_landing,
    backfill.history_backfill,
    topics.topic_dump_replay,
    topics.topic_partition_audit,
    topics.enriched_daily_increments,
    audits.join_coverage,
    audits.balance_precision_audit,
    audits.balance_log_continuity,
    audits.key_code_mismatch,
    audits.label_census,
    audits.payload_field_census,
    audits.late_arrivals,
    history.measurement_daily_rollup,
    history.station_latest_readings,
    history.top_flow_stations,
    history.flow_daily_volume,
    history.flow_hourly_resample,
    history.flow_moving_average,
    sensors.high_ph_episodes,
    sensors.high_ph_flow_asof,
    sensors.reporting_gaps,
    sensors.measurement_outliers,
    sensors.stuck_sensors,
    network.balance_map_grid,
    network.nearest_stations,
    network.neighbour_flow_correlation,
    network.station_clusters,
    network.high_ph_areas,
    sketches.measuring_quantiles_approx,
    sketches.active_stations_approx,
    sketches.busiest_stations_approx,
    forecast.flow_forecast,
    profiles.flow_profile_clusters,
    rating_curves.rating_curve_fit,
    faults.faulty_reading_classifier,
)
