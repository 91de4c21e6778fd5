"""Test that the stream decodes only the fields needed for cleaning and matches the result of a full decode."""

from fareguard.operators.transactions import clean_card_transactions
from fareguard.sources.feed import decode_feed
from fareguard.sources.schemas import TRANSACTION_FIELDS
from fareguard.sources.tables import read_table
from fareguard.streaming import fraud
from tests.support import assert_same_rows

# Synthetic records with malformed or edge-case values in fields that cleaning does not read.
LINES = [
    r'{"merchant_name": "a\qb", "is_fraud": true}',
    r'{"merchant_name": "\u12", "is_fraud": true}',
    '{"merchant_name": "a\tb", "is_fraud": true}',
    '{"customer_id": 007, "is_fraud": true}',
    '{"merchant_zip": NaN, "is_fraud": true}',
    '{"merchant_zip": [1,], "is_fraud": true}',
    '{"merchant_zip": 1e999, "card_cvv": "012", "entered_cvv": 12}',
    r'{"echo_buffer": {"is_fraud": true, "x": "\ud800"}, "transaction_date_time": "2026-01-02T03:04:05"}',
]


def test_unused_fields_are_validated_but_not_decoded(spark, odd_dir, monkeypatch):
    lines_df, decoded_fields = read_table(spark, odd_dir, "card_txn_lines"), []
    lines_df = lines_df.union(
        spark.createDataFrame(list(enumerate(LINES, start=10**9)), lines_df.schema)
    )
    monkeypatch.setattr(fraud, "stream_table", lambda *_: lines_df)
    monkeypatch.setattr(
        fraud,
        "decode_feed",
        lambda df, fields: decoded_fields.extend(fields) or decode_feed(df, fields),
    )
    cleaned_df = fraud._stream_cleaned_feed(spark, odd_dir)

    all_fields_df = decode_feed(
        lines_df, {**TRANSACTION_FIELDS, "card_cvv": "double", "entered_cvv": "double"}
    )
    assert_same_rows(
        cleaned_df.collect(),
        clean_card_transactions(all_fields_df).select(cleaned_df.columns).collect(),
    )
    assert len(decoded_fields) == 16 and "merchant_name" not in decoded_fields
