"""Unsorted-write settings scale with heap per task and apply only for the duration of the write."""

import pytest

from civistrata.sources.writers import (
    OPEN_FILES_SETTING,
    SMALL_BUFFER_OPTIONS,
    unsorted_writes,
)
from tests.support import configured


def test_open_file_limit_scales_with_heap_per_task(spark, monkeypatch):
    def get_open_file_limit(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with unsorted_writes(spark, "parquet"):
            return int(spark.conf.get(OPEN_FILES_SETTING))

    assert get_open_file_limit(4) // 10 == get_open_file_limit(40) > 0


def test_failed_write_restores_session_config(spark):
    with configured(spark, {OPEN_FILES_SETTING: "3"}):
        with pytest.raises(OSError, match="stopped"), unsorted_writes(spark, "parquet"):
            assert spark.conf.get(OPEN_FILES_SETTING) == "3"
            raise OSError("stopped")
        assert spark.conf.get(OPEN_FILES_SETTING) == "3"
    assert all(spark.conf.get(name, None) is None for name in SMALL_BUFFER_OPTIONS)


def test_non_parquet_formats_use_sorted_writes(spark):
    with unsorted_writes(spark, "orc"):
        assert spark.conf.get(OPEN_FILES_SETTING) == "0"
