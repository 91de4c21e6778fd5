"""Tests that the codegen method size limit used for feature fitting does not leak into the session config."""

import pytest
from fareguard.workspace import HUGE_METHOD_LIMIT_CONF, compilable_methods


def limit(spark):
    return spark.conf.get(HUGE_METHOD_LIMIT_CONF, None)


def test_limit_persists_until_last_overlapping_context_exits(spark):
    first_context = compilable_methods(spark)
    first_context.__enter__()
    with pytest.raises(InterruptedError), compilable_methods(spark):
        first_context.__exit__(None, None, None)
        assert limit(spark) == "8000"
        raise InterruptedError
    assert limit(spark) is None


def test_user_configured_limit_is_preserved(spark):
    spark.conf.set(HUGE_METHOD_LIMIT_CONF, 20_000)
    try:
        with compilable_methods(spark):
            assert limit(spark) == "20000"
        assert limit(spark) == "20000"
    finally:
        spark.conf.unset(HUGE_METHOD_LIMIT_CONF)
