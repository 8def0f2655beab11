"""Evaluate the models on held-out readings and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.made_up import generate_dirty_tables
from tests.support import assert_matches_sql, parse_utc, rows, run_sql, write_tables
from weirline.models import faults_sql, forecast_sql, profiles_sql
from weirline.models.faults import faulty_reading_classifier
from weirline.models.forecast import flow_forecast
from weirline.models.profiles import SHARE_COLUMNS, flow_profile_clusters
from weirline.models.rating_curves import rating_curve_fit


@pytest.fixture(scope="module")
def history_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_forecasts_beat_station_median_baseline(spark, history_dir):
    forecasts_pdf = flow_forecast(spark, history_dir).where("actual <> 0").toPandas()
    medians = dict(rows(run_sql(forecast_sql.PAST_MEDIANS, history_dir)))

    def median_relative_error(predicted: pd.Series) -> float:
        return (predicted / forecasts_pdf.actual - 1).abs().median()

    assert median_relative_error(forecasts_pdf.predicted) < 0.5 * median_relative_error(
        forecasts_pdf.code.map(medians)
    )


def test_forecasts_are_complete_and_do_not_leak_future_data(
    spark, dirty_dir, tmp_path, tiny_slices
):
    forecasts_df = flow_forecast(spark, dirty_dir)
    assert_matches_sql(
        forecasts_df.drop("predicted"), forecast_sql.FORECAST_READINGS, dirty_dir
    )
    assert np.isfinite(rows(forecasts_df.select("predicted"))).all()

    perturbed_history = [
        (
            (*row[:4], 77.0 * row[4])
            if row[2] and row[4] and row[2] >= parse_utc("2024-03-06")
            else row
        )
        for row in generate_dirty_tables()["measurement_history"]
    ]
    perturbed_df = flow_forecast(
        spark, write_tables(tmp_path, measurement_history=perturbed_history)
    )
    is_before_cutoff = col("date_measuring") < parse_utc("2024-03-07")
    expected, actual = (
        dict(rows(df.where(is_before_cutoff).select("reading_id", "predicted")))
        for df in (forecasts_df, perturbed_df)
    )
    assert expected and actual == pytest.approx(expected)


def test_fault_scores_meet_held_out_auc_threshold(spark, history_dir):
    scores_pdf = faulty_reading_classifier(spark, history_dir).toPandas()
    labelled_pdf = scores_pdf.merge(
        run_sql(faults_sql.FINAL_VERDICTS, history_dir).to_pandas()
    )
    n_faulty = labelled_pdf.faulty.sum()
    n_valid = (~labelled_pdf.faulty).sum()
    u_statistic = (
        labelled_pdf.fault_score.rank()[labelled_pdf.faulty].sum()
        - n_faulty * (n_faulty + 1) / 2
    )
    assert u_statistic / (n_faulty * n_valid) > 0.88


def test_fault_scores_ignore_reviews_of_scored_readings(
    spark, dirty_dir, tmp_path, tiny_slices
):
    scores_df = faulty_reading_classifier(spark, dirty_dir)
    assert_matches_sql(
        scores_df.drop("fault_score"), faults_sql.SCORED_READINGS, dirty_dir
    )
    expected = dict(rows(scores_df["reading_id", "fault_score"]))
    assert all(0 <= score <= 1 for score in expected.values())

    tables = generate_dirty_tables()
    tables["reading_reviews"] = [
        row for row in tables["reading_reviews"] if row[1] not in expected
    ]
    rescored_df = faulty_reading_classifier(spark, write_tables(tmp_path, **tables))
    assert dict(rows(rescored_df["reading_id", "fault_score"])) == pytest.approx(
        expected
    )


def test_fault_scores_without_any_review(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, measurement_history=[(1, "A", parse_utc("2024-03-04"), "Q", 1e308)]
    )
    assert rows(faulty_reading_classifier(spark, data_dir)) == [(1, "A", "Q", 0.5)]


def test_profile_clusters_have_low_within_cluster_variance(spark, history_dir):
    stations_pdf = flow_profile_clusters(spark, history_dir).toPandas()
    shares = stations_pdf[SHARE_COLUMNS].to_numpy()
    labels = stations_pdf.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = stations_pdf.groupby("cluster_id")[SHARE_COLUMNS].mean().to_numpy()
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.98
    assert ((shares - centroids[labels]) ** 2).sum() < 0.6 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_profiles_match_reference_sql(spark, dirty_dir, tiny_slices):
    profiles_df = flow_profile_clusters(spark, dirty_dir).drop("cluster_id")
    assert_matches_sql(profiles_df, profiles_sql.FLOW_PROFILES, dirty_dir)


def test_rating_curve_fit_recovers_coefficients_and_requires_two_levels(
    spark, tmp_path
):
    history = []
    for day in range(1, 9):
        for code, level in (("rising", day / 2), ("constant", 0.1)):
            for measurement_type, value in (("H1", level), ("Q", 3 * level**1.5)):
                history.append(
                    (
                        len(history),
                        code,
                        parse_utc(f"2024-03-0{day}"),
                        measurement_type,
                        value,
                    )
                )
    [curve] = rows(
        rating_curve_fit(spark, write_tables(tmp_path, measurement_history=history))
    )
    assert curve == pytest.approx(("rising", 8, np.log(3), 1.5, 0))


@pytest.mark.parametrize(
    "job", [flow_forecast, faulty_reading_classifier, flow_profile_clusters]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
