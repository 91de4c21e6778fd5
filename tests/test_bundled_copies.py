"""Tests that bundling oversampled duplicates into one row is equivalent to training on one row per duplicate."""

import numpy as np
import pytest
from fareguard.operators import sampling


def test_bundles_have_bounded_size_and_preserve_draws(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MIN_BUNDLED_DRAWS", 0)
    df = spark.range(4000).selectExpr(
        "nullif(id div 2, 0) AS key", "id", "int(id < 4) AS label"
    )
    bundled_rows = sampling.oversample(df, "key", "label", bundle=True).collect()
    expected_draws = [
        (row.draw, row.id) for row in sampling.oversample(df, "key", "label").collect()
    ]
    assert sorted(
        (draw, row.id)
        for row in bundled_rows
        for draw in [row.draw, *row["_more_draws"]]
    ) == sorted(expected_draws)
    assert (
        len(bundled_rows) == 4016
        and max(len(row["_more_draws"]) for row in bundled_rows)
        < 2 * sampling.DRAWS_PER_BUNDLE
    )
