from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedStop, parse_date, create_df, rows
from tillbook.errors import ConfigurationError
from tillbook.sources import files, workspace
from tillbook.sources.monthly_table import NO_VERSION, MonthlyTable
from tillbook.sources.tables import append_batch, read_table

SCHEMA = "day date, value bigint"
JANUARY = parse_date("2026-01-05")
FEBRUARY = parse_date("2026-02-05")


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"), SCHEMA, F.col("day"))
    assert (table.version(), rows(table.read())) == (NO_VERSION, [])
    table.append(create_df(spark, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)], SCHEMA))
    return table


def values(df):
    return sorted(value for _, value in rows(df))


def test_replace_preserves_other_partitions_and_earlier_versions(spark, table):
    table.replace({202601}, create_df(spark, [(JANUARY, 9)], SCHEMA))
    assert values(table.read()) == [2, 3, 9]
    assert values(table.read({202602, 0})) == [2, 3]
    assert values(table.written_in(1)) == [9]
    assert values(table.read(as_of=0)) == [1, 2, 3]
    assert table.superseded_folders(1) == [f"{table.path}/data/version-0/month=202601"]
    assert table.superseded_folders(2) == []


def test_replace_with_no_rows_drops_partition(spark, table):
    table.replace({202601}, create_df(spark, [], SCHEMA))
    assert table.months() == {0, 202602}


def test_append_with_explicit_version_is_idempotent(spark, table):
    for _ in range(2):
        table.append(create_df(spark, [(JANUARY, 7)], SCHEMA), version=4)
    assert values(table.read()) == [1, 2, 3, 7]


def test_uncommitted_write_is_invisible_and_does_not_affect_next_commit(
    spark, table, monkeypatch
):
    def fail_commit(*_):
        raise SimulatedStop

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(files, "create_text", fail_commit)
        table.replace({202601}, create_df(spark, [(JANUARY, 9)], SCHEMA))
    assert values(table.read()) == [1, 2, 3]
    table.append(create_df(spark, [(FEBRUARY, 4)], SCHEMA))
    assert values(table.read()) == [1, 2, 3, 4]


def test_read_ignores_duplicate_and_incomplete_batches(spark, tmp_path):
    for batch_id, value in [(0, 1), (1, 2), (1, 3), (2, 4)]:
        append_batch(create_df(spark, [(None, value)], SCHEMA), str(tmp_path), batch_id)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert values(read_table(spark, str(tmp_path))) == [1, 3]


def test_materialize_writes_to_checkpoint_dir(spark):
    [file, *_] = workspace.materialize(spark.range(3), "test").inputFiles()
    assert files.contains_path(spark, spark.conf.get("spark.checkpoint.dir"), file)


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_defaults_to_single_temp_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        [workspace.get_checkpoint_dir(session)]
        == [workspace.get_checkpoint_dir(session)]
        == checkpoint_dirs
    )
