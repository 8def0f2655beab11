"""The full station application as a single streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from weirline.application import INPUT_LOGS, StationApp
from weirline.folders import resolve_output_folder
from weirline.frames import cached, union_by_name
from weirline.operators.decoding import decode_logs, fail_on_rejected
from weirline.operators.enrichment import flatten_location
from weirline.operators.offsets import unseen
from weirline.sources.replay import ReplayOrder
from weirline.sources.stored import collect_file_ids
from weirline.streaming.job import StreamJob, StreamSettings


def station_app_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
    strict: bool = False,
    every_change: bool = False,
) -> DataFrame:
    """Run the application: both feeds, running flow balances, and location-enriched balances.

    Returns each station's last published enriched balance. If ``strict``, an invalid record fails
    the stream before any of its batch is written, instead of being quarantined. One enriched message
    is published per station and batch or, with ``every_change``, per record of either log.
    """
    app = run_station_app(spark, data_dir, output_dir, settings, strict, every_change)
    return flatten_location(app.enriched.read())


def stage_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Run the application and return the total record count for each stage.

    Each batch logs its own counts and stores them in the ``stage_counts`` feed.
    """
    app = run_station_app(spark, data_dir, output_dir, settings)
    # The enriched message count depends on batch boundaries, so report the station count instead.
    counts = app.stage_counts.read().drop("enriched_records")
    totals = (zeroifnull(F.sum(stage)).alias(stage) for stage in counts.columns)
    station_count = app.enriched.read().agg(count("*")).scalar()
    return counts.agg(*totals).withColumn("enriched_stations", station_count)


def run_station_app(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
    strict: bool = False,
    every_change: bool = False,
) -> StationApp:
    """Process both logs in micro-batches, skipping records already processed by the last rebuild."""
    app = StationApp.current(resolve_output_folder(spark, output_dir))
    is_rebuilt = bool(app.rebuilt_from.versions())
    rebuild_manifest = app.rebuilt_from.read()
    skipped_files = collect_file_ids(rebuild_manifest) if is_rebuilt else []
    job = StreamJob(
        "station_app",
        spark,
        data_dir,
        app.folder.path,
        settings,
        ReplayOrder(),
        skipped_files,
    )
    if is_rebuilt and job.settings.source:
        raise ValueError(
            "a rebuild from stored logs cannot be continued from broker topics"
        )

    def apply_batch(decoded: DataFrame, batch_id: int) -> None:
        # Version 0 is reserved for the rebuild.
        app.apply(
            fail_on_rejected(decoded) if strict else decoded, batch_id + 1, every_change
        )

    def apply_new_records(decoded: DataFrame, batch_id: int) -> None:
        """Skip records the rebuild processed, which can reappear in moved or rewritten files."""
        with cached(decoded):
            log_filters = [col("source_log") == name for name in INPUT_LOGS]
            apply_batch(
                union_by_name(
                    *(
                        unseen(decoded.filter(cond), rebuild_manifest.filter(cond))
                        for cond in log_filters
                    )
                ),
                batch_id,
            )

    job.run(
        decode_logs(job.logs(*INPUT_LOGS)),
        apply_new_records if is_rebuilt else apply_batch,
        outbound=lambda batch_id: app.outbound(batch_id + 1),
    )
    return app
