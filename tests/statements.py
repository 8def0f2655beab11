"""Reference SQL queries for every job whose result can be expressed in SQL."""

from weirline.models import rating_curves, rating_curves_sql
from weirline.plans import (
    audits,
    audits_sql,
    balances,
    balances_sql,
    history,
    history_sql,
    loads,
    loads_sql,
    messages,
    messages_sql,
    network,
    network_sql,
    rebuild,
    rebuild_sql,
    registry,
    registry_sql,
    sensors,
    sensors_sql,
    topics,
    topics_sql,
)
from weirline.streaming import (
    alerts,
    alerts_sql,
    changelogs,
    changelogs_sql,
    feeds,
    feeds_sql,
    hours,
    hours_sql,
    station_app,
    station_app_sql,
    tables,
    tables_sql,
)

REFERENCE_SQL_BY_JOB = {
    audits.balance_log_continuity: audits_sql.BALANCE_LOG_CONTINUITY,
    audits.balance_precision_audit: audits_sql.BALANCE_PRECISION_AUDIT,
    audits.join_coverage: audits_sql.JOIN_COVERAGE,
    audits.key_code_mismatch: audits_sql.KEY_CODE_MISMATCH,
    audits.label_census: audits_sql.LABEL_CENSUS,
    audits.late_arrivals: audits_sql.LATE_ARRIVALS,
    audits.payload_field_census: audits_sql.PAYLOAD_FIELD_CENSUS,
    balances.balance_by_type: balances_sql.BALANCE_BY_TYPE,
    balances.balance_daily_snapshots: balances_sql.BALANCE_DAILY_SNAPSHOTS,
    balances.balance_latest: balances_sql.BALANCE_LATEST,
    balances.enriched_balance: balances_sql.ENRICHED_BALANCE,
    balances.enriched_changelog: balances_sql.ENRICHED_CHANGELOG,
    balances.flow_balance: balances_sql.FLOW_BALANCE,
    balances.flow_balance_changelog: balances_sql.FLOW_BALANCE_CHANGELOG,
    balances.flow_balance_deduplicated: balances_sql.FLOW_BALANCE_DEDUPLICATED,
    history.flow_daily_volume: history_sql.FLOW_DAILY_VOLUME,
    history.flow_hourly_resample: history_sql.FLOW_HOURLY_RESAMPLE,
    history.flow_moving_average: history_sql.FLOW_MOVING_AVERAGE,
    history.measurement_daily_rollup: history_sql.MEASUREMENT_DAILY_ROLLUP,
    history.station_latest_readings: history_sql.STATION_LATEST_READINGS,
    history.top_flow_stations: history_sql.TOP_FLOW_STATIONS,
    loads.balance_merge: loads_sql.BALANCE_MERGE,
    loads.measurement_landing: loads_sql.MEASUREMENT_LANDING,
    loads.registry_merge: loads_sql.REGISTRY_MERGE,
    messages.balance_decode: messages_sql.BALANCE_DECODE,
    messages.balance_messages: messages_sql.BALANCE_MESSAGES,
    messages.enriched_messages: messages_sql.ENRICHED_MESSAGES,
    messages.measurement_decode: messages_sql.MEASUREMENT_DECODE,
    messages.measurement_split: messages_sql.MEASUREMENT_SPLIT,
    messages.record_quarantine: messages_sql.RECORD_QUARANTINE,
    messages.registry_decode: messages_sql.REGISTRY_DECODE,
    network.balance_map_grid: network_sql.BALANCE_MAP_GRID,
    network.high_ph_areas: network_sql.HIGH_PH_AREAS,
    network.nearest_stations: network_sql.NEAREST_STATIONS,
    network.neighbour_flow_correlation: network_sql.NEIGHBOUR_FLOW_CORRELATION,
    network.station_clusters: network_sql.STATION_CLUSTERS,
    rating_curves.rating_curve_fit: rating_curves_sql.RATING_CURVES,
    rebuild.station_app_rebuild: rebuild_sql.STATION_APP_REBUILD,
    registry.high_ph_location_asof: registry_sql.HIGH_PH_LOCATION_ASOF,
    registry.registry_history: registry_sql.REGISTRY_HISTORY,
    registry.registry_latest: registry_sql.REGISTRY_LATEST,
    registry.registry_location_check: registry_sql.REGISTRY_LOCATION_CHECK,
    sensors.high_ph_episodes: sensors_sql.HIGH_PH_EPISODES,
    sensors.high_ph_flow_asof: sensors_sql.HIGH_PH_FLOW_ASOF,
    sensors.measurement_outliers: sensors_sql.MEASUREMENT_OUTLIERS,
    sensors.reporting_gaps: sensors_sql.REPORTING_GAPS,
    sensors.stuck_sensors: sensors_sql.STUCK_SENSORS,
    topics.enriched_daily_increments: topics_sql.ENRICHED_DAILY_INCREMENTS,
    topics.topic_partition_audit: topics_sql.TOPIC_PARTITION_AUDIT,
    alerts.high_ph_alerts_stream: alerts_sql.HIGH_PH_ALERTS,
    alerts.high_ph_sessions_stream: alerts_sql.HIGH_PH_SESSIONS,
    alerts.silent_stations_stream: alerts_sql.SILENT_STATIONS,
    changelogs.enriched_updates_stream: changelogs_sql.ENRICHED_UPDATES,
    changelogs.flow_balance_changelog_stream: changelogs_sql.BALANCE_CHANGELOG,
    feeds.flow_feed_stream: feeds_sql.FLOW_FEED,
    feeds.high_ph_feed_stream: feeds_sql.HIGH_PH_FEED,
    hours.flow_hourly_closing_stream: hours_sql.CLOSED_FLOW_HOURS,
    hours.flow_hourly_stream: hours_sql.FLOW_HOURS,
    hours.high_ph_flow_hours_stream: hours_sql.HIGH_PH_FLOW_HOURS,
    station_app.stage_metrics_stream: station_app_sql.STAGE_TOTALS,
    station_app.station_app_stream: station_app_sql.ENRICHED_BALANCES,
    tables.balance_registry_join_stream: tables_sql.LOCATED_LATEST_BALANCES,
    tables.balance_table_stream: tables_sql.LATEST_BALANCES,
    tables.flow_balance_stream: tables_sql.FLOW_BALANCES,
    tables.registry_table_stream: tables_sql.LATEST_POSITIONS,
}
