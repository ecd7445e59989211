"""Tests for scratch storage, size estimation and session configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.skew import find_hot_keys
from smeltery.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialized,
    create_scratch_folder,
    scratch_scope,
)
from smeltery.runtime.session import overriding
from smeltery.runtime.sizing import estimate_size_bytes, materialize_if_expensive
from tests.sessions import create_isolated_session


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        shared_dir.removeprefix("file:") in materialize(spark.range(1)).inputFiles()[0]
    )


def test_scratch_folder_requires_shared_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )


def test_only_large_shuffled_dataframes_are_materialized(spark, as_if_large):
    assert not materialize_if_expensive(spark.range(9).distinct()).inputFiles()
    assert not materialize_if_expensive(
        as_if_large.range(9).filter("id > 3")
    ).inputFiles()
    assert materialize_if_expensive(as_if_large.range(9).distinct()).inputFiles()


@pytest.mark.parametrize("settings", [{}, {"spark.smeltery.example": "own"}])
def test_config_is_restored_when_last_override_exits(spark, settings):
    session = create_isolated_session(spark, settings)
    key = "spark.smeltery.example"
    first_override = overriding(session, key, "borrowed")
    first_override.__enter__()
    with overriding(session, key, "borrowed"):
        first_override.__exit__(None, None, None)
        assert session.conf.get(key) == "borrowed"
    assert session.conf.get(key, None) == settings.get(key)


def test_scratch_cleanup_deletes_only_scoped_files(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark), materialized(spark.range(1)) as scoped_df:
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (unscoped_df, scoped_df, materialize(scoped_df))
        ]
        assert all(file.exists() for file in files)
    assert [file.exists() for file in files] == [True, False, False]


def test_highly_compressed_input_is_still_treated_as_large(spark, capsys):
    duplicates_df = materialize(
        spark.range(12_000_000).select(F.lit(7).alias("key"), F.lit("x").alias("value"))
    )
    assert estimate_size_bytes(duplicates_df) < 2**20
    assert list(find_hot_keys(duplicates_df, F.col("key")).parts) == [7]
    enrich(
        spark.range(9), Lookup(duplicates_df, F.col("key"), F.col("id"), ["value"])
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out
