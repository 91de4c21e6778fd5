"""Tests for high-cardinality target encoding and analysis of arbitrary tables. All records are synthetic."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from fareguard.plans.features import (
    apply_category_rates,
    rate_any_categories,
    wide_category_features,
)
from tests.support import add_rows, assert_same_rows, read_table_rows


def test_out_of_fold_encoding_does_not_leak_labels(
    spark, odd_dir, tmp_path, broadcasting
):
    flipped_rows = [
        (
            row | {"is_fraud": not row["is_fraud"]}
            if row["txn_id"] % 5 == 2 and row["is_fraud"] is not None
            else row
        )
        for row in read_table_rows(odd_dir, "card_txns")
    ]
    data_dirs = odd_dir, add_rows(tmp_path, "card_txns", flipped_rows)
    before, after = (
        sorted(wide_category_features(spark, data_dir).collect())
        for data_dir in data_dirs
    )
    assert all(
        (old == new) == (old.fold == 2) for old, new in zip(before, after, strict=True)
    )


def test_saved_rates_apply_to_new_rows(spark, tmp_path):
    (tmp_path / "old.csv").write_text("shop,bad\na,1\na,0\n,1\nb,0\nb,\n")
    (tmp_path / "new.csv").write_text('shop\na\n""\nunseen\n')
    encoded_train_df = rate_any_categories(
        spark, f"{tmp_path}/old.csv", "id", "bad", ["shop"], f"{tmp_path}/out", 2, 1.0
    )
    expected = [(1, 1, 0.0), (2, 1, 1.0), (3, 0, 0.0), (4, 0, 1.0), (5, 1, 0.25)]
    assert_same_rows(
        encoded_train_df.select("id", "shop_rate_n", "shop_rate").collect(), expected
    )
    encoded_new_df = apply_category_rates(
        spark, f"{tmp_path}/new.csv", f"{tmp_path}/out"
    ).select("shop", "shop_rate")
    assert_same_rows(
        encoded_new_df.collect(), [("a", 0.5), (None, 0.75), ("unseen", 0.5)]
    )
