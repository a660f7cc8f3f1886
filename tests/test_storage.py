"""Test scratch storage, persisted tables and interrupted updates."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from spindlecast.queries import sql
from spindlecast.queries.feed import READINGS_UPSERT_SQL
from spindlecast.workspace import (
    materialize,
    scratch_path,
    scratch_scope,
    shared_folder,
)
from tests.fleet import day


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        path = Path(scratch_path(spark))
        materialize(spark.range(3), str(path))
        assert path.exists()
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()
    assert outer_scope_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(
            SimpleNamespace(conf={"spark.master": master}, sparkContext=context)
        )


def test_materialize_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        materialize(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
