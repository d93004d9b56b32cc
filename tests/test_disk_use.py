"""Tests that iterative jobs free disk space as they run without affecting their results."""

from pathlib import Path
from unittest.mock import PropertyMock, patch

import pytest
from pyspark import SparkContext
from panelwise.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    Workspace,
    get_shared_folder,
)
from tests.support import assert_rows


def patch_default_parallelism(parallelism: int):
    return patch.object(
        SparkContext, "defaultParallelism", PropertyMock(return_value=parallelism)
    )


def shuffle_file_sizes(spark) -> dict[Path, int]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    sizes = {}
    for local_dir in local_dirs:
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            try:
                sizes[path] = path.stat().st_size
            except FileNotFoundError:
                continue
    return sizes


def input_files_exist(df) -> bool:
    return all(Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles())


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    df = spark.range(3)
    with Workspace(spark) as outer:
        outer_state = outer.store(df, "state")
        with pytest.raises(RuntimeError, match="stopped"), Workspace(spark) as inner:
            unnamed_df = inner.store(df)
            old_state = inner.store(df, "state")
            new_state = inner.store(old_state.selectExpr("id + 1 AS id"), "state")
            assert_rows(new_state, [(1,), (2,), (3,)])
            assert input_files_exist(unnamed_df) and not input_files_exist(old_state)
            raise RuntimeError("stopped for the test")
        assert (
            input_files_exist(outer_state)
            and not input_files_exist(unnamed_df)
            and not input_files_exist(new_state)
        )
    assert Path(get_shared_folder(spark).removeprefix("file:")).is_dir()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
