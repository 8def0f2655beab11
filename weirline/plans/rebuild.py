"""Reset the station application and recompute all its outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode, lit

from weirline.application import INPUT_LOGS, StationApp
from weirline.folders import resolve_output_folder
from weirline.frames import union_by_name
from weirline.operators.decoding import decode_logs
from weirline.session import run_concurrently
from weirline.sources import stored


def station_app_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all outputs by replaying both logs from the start, and return counts per output.

    The outputs form a new generation, which atomically replaces all previous state and outputs
    once complete. A stream started afterwards processes the records the rebuild did not cover.
    """
    root = resolve_output_folder(spark, output_dir)
    logs = {name: stored.read_log(spark, data_dir, name) for name in INPUT_LOGS}
    processed_offsets = (
        log.select(lit(name).alias("source_log"), stored.file_id(), "log_offset")
        for name, log in logs.items()
    )
    with root.staging() as staging_folder:
        staged_app = StationApp(staging_folder)
        run_concurrently(
            spark,
            lambda: staged_app.apply(decode_logs(logs), version=0),
            lambda: staged_app.rebuilt_from.append(
                union_by_name(*processed_offsets), version=0
            ),
        )
        staging_folder.move_to(
            root / f"generation={max(root.numbers('generation'), default=-1) + 1}"
        )
    return count_outputs(StationApp.current(root))


def count_outputs(app: StationApp) -> DataFrame:
    """Count the records and distinct stations in each of the main outputs."""
    keys_by_output = {
        "flow_feed": app.flow_feed.read().select("record_key"),
        "high_ph_feed": app.high_ph_feed.read().select("record_key"),
        "balance_changelog": app.balance_changelog.read().select("record_key"),
        "balances": app.balances.read().select("code"),
        "registry": app.registry.read().select("code"),
        "enriched": app.enriched.read().select("code"),
    }
    tagged_keys = (
        df.toDF("code").withColumns({"output_name": lit(name), "is_row": lit(True)})
        for name, df in keys_by_output.items()
    )
    # Add a placeholder row per output so empty outputs still appear in the report.
    placeholders = app.folder.spark.range(0, 1, 1, 1).select(
        explode(lit(list(keys_by_output)))
    )
    return (
        union_by_name(*tagged_keys, placeholders.toDF("output_name"))
        .groupBy("output_name")
        .agg(count("is_row").alias("records"), count_distinct("code").alias("stations"))
    )
