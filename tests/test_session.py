"""Test temporary session config overrides and concurrent actions."""

import time

import pytest

from tapetalk.session import run_concurrently, session_setting


@pytest.mark.parametrize(
    "name", ["spark.sql.shuffle.partitions", "spark.sql.files.openCostInBytes"]
)
def test_setting_is_restored_when_last_context_exits(spark, name):
    original_conf = spark.conf.getAll
    with session_setting(spark, name, "77"):
        with session_setting(spark, name, "77"):
            pass
        assert spark.conf.get(name) == "77"
    assert spark.conf.getAll == original_conf


def test_error_is_raised_only_after_other_actions_complete(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
