"""DuckDB SQL reference queries for the feature tables."""

from fareguard.operators.transactions import IDENTIFIER_COLUMNS, MONEY_COLUMNS
from fareguard.plans.shared_sql import FRAUD_COUNTS_AND_RATE, finite
from fareguard.plans.transactions_sql import CLEAN_CARD_TXNS
from fareguard.sources.schemas import PCA_COLUMNS, TABLE_SCHEMAS

INDICATOR_COLUMNS = """acq_country, merchant_category_code, merchant_country_code, pos_condition_code, pos_entry_mode,
    transaction_type, hour, day, card_present, expiration_date_key_in_match, cvv_match, country_match"""
INDICATOR_NAMES = INDICATOR_COLUMNS.replace(",", " ").split()

INDICATOR_VALUES = f"""(
    SELECT txn_id, is_fraud, unnest(range(12)) AS block, unnest({INDICATOR_NAMES}) AS feature,
           coalesce(unnest([{", ".join(f"{name}::VARCHAR" for name in INDICATOR_NAMES)}]), 'None') AS feature_value
    FROM ({CLEAN_CARD_TXNS}))"""


def _safe_log(expr: str) -> str:
    return f"CASE WHEN {expr} > 0 THEN ln({expr}) END"


def _standardize(expr: str, fitted: str = "true") -> str:
    train_expr = f"CASE WHEN {fitted} THEN {expr} END"
    return f"({expr} - avg({train_expr}) OVER ()) / coalesce(nullif(stddev_pop({train_expr}) OVER (), 0), 1)"


def _card_features(fitted: str, returned: str) -> str:
    return f"""
WITH vocabulary AS (
    SELECT block, feature_value, row_number() OVER (ORDER BY block, feature_value) - 1 AS place
    FROM {INDICATOR_VALUES} WHERE {fitted} GROUP BY block, feature_value),
hot AS (
    SELECT txn_id, string_agg(place::VARCHAR, ',' ORDER BY place) AS places
    FROM {INDICATOR_VALUES} JOIN vocabulary USING (block, feature_value) GROUP BY txn_id)
SELECT txn_id, coalesce(places, '') AS hot_positions, {_safe_log("credit_limit")} AS log_credit_limit,
       {_safe_log("transaction_amount")} AS log_transaction_amount, {_safe_log("current_balance")} AS log_current_balance,
       {_standardize("available_money", fitted)} AS available_money_z, credit_share,
       (SELECT count(*) + 5 FROM vocabulary)::INT AS width
FROM ({CLEAN_CARD_TXNS}) LEFT JOIN hot USING (txn_id) QUALIFY {returned}"""


CARD_FEATURES = _card_features(fitted="true", returned="true")

APPLY_SAVED_FEATURES = _card_features(
    fitted="is_fraud IS NOT NULL", returned="is_fraud IS NULL"
)

FRAUD_RATE_BY_INDICATOR = f"""
SELECT feature, feature_value, (row_number() OVER (ORDER BY block, feature_value) - 1)::INT AS vector_position,
       {FRAUD_COUNTS_AND_RATE}
FROM {INDICATOR_VALUES} GROUP BY block, feature, feature_value"""

PCA_FEATURES = f"""
SELECT txn_id, fraud_class AS label, {_safe_log("raised")} AS log_amount, {_standardize("seconds")} AS time_z,
       {", ".join(f"{finite(name)} AS {name}" for name in PCA_COLUMNS)}
FROM (SELECT *, if(amount = 0, 0.01, {finite("amount")}) AS raised, {finite("elapsed_seconds")} AS seconds
      FROM pca_txns)"""

CUSTOM_FEATURE_STAGE = f"""
SELECT *, {_standardize("logged")} AS scaled
FROM (SELECT txn_id, {finite("transaction_amount")} AS selected, {_safe_log("selected")} AS logged FROM card_txns)"""


def _typed_features(
    dataset: str,
    label: str,
    log_cols: list[str],
    scaled_col: str,
    excluded_cols: list[str],
) -> str:
    table, subqueries = f"{dataset}_txns", []
    for index, (name, dtype) in enumerate(TABLE_SCHEMAS[table].items()):
        if name in ["txn_id", label, *excluded_cols]:
            continue
        text_expr = f"coalesce(nullif({name}::VARCHAR, ''), 'None')"
        numeric_expr = f"({finite(name)})"
        source = table
        if dtype in ("string", "boolean"):
            feature = f"{int(dtype == 'boolean')}, {index}, 'indicator', category, ({text_expr} = category)::INT"
            source = f"{table}, (SELECT DISTINCT {text_expr} AS category FROM {table})"
        elif name in log_cols:
            feature = f"2, {log_cols.index(name)}, 'log', NULL, {_safe_log(f'if({numeric_expr} = 0, 0.01, {numeric_expr})')}"
        elif name == scaled_col:
            feature = f"3, 0, 'scaled', NULL, {_standardize(numeric_expr)}"
        else:
            feature = f"4, {index}, 'plain', NULL, {numeric_expr}"
        is_present = (
            f"{name} <> ''"
            if dtype == "string"
            else f"{name if dtype == 'boolean' else numeric_expr} IS NOT NULL"
        )
        has_values = f"EXISTS (FROM {table} WHERE {is_present})"
        subqueries.append(
            f"SELECT '{name}', {label}::INT, {feature} FROM {source} WHERE {has_values}"
        )
    return f"""
SELECT '{dataset}' AS dataset, (row_number() OVER (ORDER BY part, place, feature_value) - 1)::INT AS vector_position,
       column_name, kind, feature_value::VARCHAR AS feature_value, count(value) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(value) FILTER (outcome = 1) AS fraud_mean
FROM ({" UNION ALL ".join(subqueries)}) cells(column_name, outcome, part, place, kind, feature_value, value)
GROUP BY part, place, column_name, kind, cells.feature_value"""


FEATURES_BY_TYPE = f"""{_typed_features("card", "is_fraud", MONEY_COLUMNS, "available_money", IDENTIFIER_COLUMNS)}
UNION ALL {_typed_features("pca", "fraud_class", ["amount"], "elapsed_seconds", [])}"""

OUT_OF_FOLD_RATES = """
WITH folded AS (
    SELECT txn_id, is_fraud::INTEGER AS label, nullif(merchant_name, '') AS merchant, account_number AS account,
           CASE WHEN is_fraud IS NOT NULL THEN ((txn_id % 5 + 5) % 5)::INTEGER END AS fold
    FROM card_txns),
evidence AS (
    SELECT own.fold, label, merchant, account
    FROM (SELECT DISTINCT fold FROM folded) own
    JOIN folded ON label IS NOT NULL AND folded.fold IS DISTINCT FROM own.fold),
priors AS (SELECT fold, avg(label) AS prior_rate FROM evidence GROUP BY ALL),
merchants AS (SELECT fold, merchant, count(*) AS n, sum(label) AS frauds FROM evidence GROUP BY ALL),
accounts AS (SELECT fold, account, count(*) AS n, sum(label) AS frauds FROM evidence GROUP BY ALL)
SELECT txn_id, t.fold, prior_rate,
       coalesce(m.n, 0) AS merchant_n, (coalesce(m.frauds, 0) + 20 * prior_rate) / (merchant_n + 20) AS merchant_rate,
       coalesce(a.n, 0) AS account_n, (coalesce(a.frauds, 0) + 20 * prior_rate) / (account_n + 20) AS account_rate
FROM folded t LEFT JOIN priors p ON t.fold IS NOT DISTINCT FROM p.fold
LEFT JOIN merchants m ON t.fold IS NOT DISTINCT FROM m.fold AND t.merchant IS NOT DISTINCT FROM m.merchant
LEFT JOIN accounts a ON t.fold IS NOT DISTINCT FROM a.fold AND t.account IS NOT DISTINCT FROM a.account"""
