import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from fareguard.learning import array_stages
from fareguard.learning.array_stages import ArrayTransformer
from fareguard.learning.distance import MahalanobisDistance
from fareguard.learning.stages import LogTransformer, ColumnScaler
from fareguard.plans.features import anomaly_distance_stage
from fareguard.sources.schemas import PCA_COLUMNS
from tests.support import add_rows, read_table_rows


class PolarTransform(ArrayTransformer):
    def apply(self, values):
        return np.column_stack([np.hypot(*values.T), np.arctan2(*values.T)])


def reference_mahalanobis_distances(values, train_mask):
    train_values = values[train_mask & np.isfinite(values).all(axis=1)]
    centred = np.where(np.isfinite(values), values, np.nan) - train_values.mean(axis=0)
    return np.sqrt(
        (centred @ np.linalg.inv(np.cov(train_values.T, bias=True)) * centred).sum(
            axis=1
        )
    )


def test_sample_distances_match_numpy(spark, small_dir):
    txns_pdf = pd.DataFrame(read_table_rows(small_dir, "pca_txns")).sort_values(
        "txn_id"
    )
    actual_pdf = anomaly_distance_stage(spark, small_dir).orderBy("txn_id").toPandas()
    expected = reference_mahalanobis_distances(
        txns_pdf[PCA_COLUMNS].to_numpy(), (txns_pdf.fraud_class == 0).to_numpy()
    )
    assert (
        actual_pdf.distance.to_numpy() == pytest.approx(expected, nan_ok=True)
        and np.isnan(expected).any()
    )
    assert (actual_pdf.distance[actual_pdf.label == 0] ** 2).mean() == pytest.approx(28)


def test_singular_covariance_and_empty_input_yield_no_distances(
    spark, odd_dir, tmp_path
):
    assert {
        row.distance for row in anomaly_distance_stage(spark, odd_dir).collect()
    } == {None}
    assert anomaly_distance_stage(spark, add_rows(tmp_path, "pca_txns", [])).isEmpty()


@pytest.mark.parametrize("partitions", [1, 11])
def test_reloaded_pipeline_matches_reference_regardless_of_partitioning(
    spark, tmp_path, monkeypatch, partitions
):
    monkeypatch.setattr(array_stages, "SUMMARIES_PER_MERGE", 3)
    x, y, z = np.random.default_rng(0).normal(2, size=(3, 300))
    df = spark.createDataFrame(
        pd.DataFrame({"id": range(300), "x": x, "y": y, "far": z + 1e9})
    )
    stages = [
        LogTransformer("x"),
        PolarTransform(["x", "y"], ["radius", "angle"]),
        MahalanobisDistance(["radius", "angle", "far"], "distance", "id % 3 > 0"),
        ColumnScaler("distance", "scaled"),
    ]
    Pipeline(stages=stages).fit(df.repartition(partitions)).save(f"{tmp_path}/fitted")
    actual = sorted(
        PipelineModel.load(f"{tmp_path}/fitted")
        .transform(df.repartition(12 - partitions))
        .collect()
    )

    log_x = np.log(np.where(x > 0, x, np.nan))
    expected = reference_mahalanobis_distances(
        np.column_stack([np.hypot(log_x, y), np.arctan2(log_x, y), z]),
        np.arange(300) % 3 > 0,
    )
    assert [row.distance is None for row in actual] == (x <= 0).tolist()
    expected_scaled = (expected - np.nanmean(expected)) / np.nanstd(expected)
    assert np.array([row.scaled for row in actual], float) == pytest.approx(
        expected_scaled, abs=1e-5, nan_ok=True
    )
