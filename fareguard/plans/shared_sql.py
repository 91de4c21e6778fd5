"""SQL fragments shared by the DuckDB reference queries that the tests compare job results against.

The queries are written for readability and single-node execution, and deliberately share no code with the jobs.
"""

DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]{1,18}"

VALUE_SUMMARY_STATS = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max_value"""

FRAUD_COUNTS_AND_RATE = """
    count(*) AS txns, count(is_fraud) AS labelled, count(*) FILTER (is_fraud) AS frauds,
    avg(is_fraud::INT) AS fraud_rate"""


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def week_end(date_expr: str) -> str:
    return f"({date_expr} + (7 - isodow({date_expr}))::INT)"


def weeks_between(start_date: str, end_date: str) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 7 DAY))::DATE"


def parse_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {expr} NOT LIKE '0000%'
               THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"""


def parse_timestamp(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}(-[0-9]{{2}}){{2}}[T ][0-9]{{2}}(:[0-9]{{2}}){{2}}')
               THEN try_strptime(replace({expr}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""


def clamp_and_round_price(price: str) -> str:
    return f"round_even(round(least(greatest({price}, 10), 150)::DOUBLE, 6), 0)"
