"""Table writes are atomic and affect only the specified partitions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.schemas import RAW_SCHEMA
from skyledger.session import (
    LOCAL_WORK_DIR_ENV_VAR,
    discarding_intermediates,
    materialize,
    new_work_path,
)
from skyledger.sources.warehouse import Warehouse, read_date_range
from tests.support import make_date, create_df, make_raw_row, collect_sorted_values


@pytest.fixture
def table(spark, warehouse):
    warehouse.raw.replace(
        create_df(
            spark, RAW_SCHEMA, [make_raw_row("may", 1), make_raw_row("june", 40)]
        ),
        origin="fixture",
    )
    return warehouse.raw


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.raw.exists()
    assert warehouse.raw.read().schema == RAW_SCHEMA
    assert warehouse.raw.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read("raw")


def test_draft_is_invisible_until_commit_and_readers_keep_their_snapshot(spark, table):
    snapshot_df = table.read()
    draft = table.draft(create_df(spark, RAW_SCHEMA, [make_raw_row("new", 1)]))
    assert collect_sorted_values(table.read(), "city") == ["june", "may"]
    table.commit(draft)
    assert collect_sorted_values(table.read(), "city") == ["new"]
    assert collect_sorted_values(snapshot_df, "city") == ["june", "may"]


def test_partition_overwrite_preserves_other_partitions_and_metadata(
    spark, warehouse, table
):
    previous_version = table.version()
    table.replace(create_df(spark, RAW_SCHEMA, [make_raw_row("new", 41)]), {"2026-06"})
    reopened = Warehouse(spark, warehouse.root).open("raw")
    assert collect_sorted_values(reopened.read(), "city") == ["may", "new"]
    assert reopened.version().changed_since(previous_version.folders) == {"2026-06"}
    assert reopened.version().notes["origin"] == "fixture"


def test_read_date_range_prunes_partitions(table):
    may_df = read_date_range(table, make_date(1), make_date(32))
    assert collect_sorted_values(may_df, "city") == ["may"]
    assert [path.split("/")[-2] for path in may_df.inputFiles()] == ["month=2026-05"]
    assert read_date_range(table).count() == 2


def test_local_session_lists_many_partitions_without_spark_job(spark, warehouse):
    warehouse.raw.replace(
        create_df(
            spark,
            RAW_SCHEMA,
            [make_raw_row("A", 1 + 31 * month) for month in range(40)],
        )
    )
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    assert len(warehouse.raw.read().inputFiles()) == 40
    assert get_job_count() == initial_job_count


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="planted"):
        table.replace(
            table.read().withColumn("city", F.raise_error("planted").cast("string"))
        )
    assert collect_sorted_values(table.read(), "city") == ["june", "may"]


def test_append_rejects_column_type_mismatch(table):
    with pytest.raises(TypeError, match="latitude"):
        table.append(table.read().withColumn("latitude", F.lit(1.5)))


def test_only_first_concurrent_draft_commits(table):
    first = table.draft(table.read())
    second = table.draft(table.read())
    table.commit(first)
    with pytest.raises(FileExistsError):
        table.commit(second)


def test_latest_version_is_resolved_after_each_commit(spark, warehouse):
    for version in range(1, 10):
        warehouse.publish("counter", spark.range(version, numPartitions=1))
        assert warehouse.open("counter").version().number == version


def test_unused_folders_lists_paths_unreferenced_by_retained_versions(
    spark, warehouse, table
):
    old_june_folder = table.version().folders["2026-06"][0]
    uncommitted_folder = table.draft(table.read()).folders["2026-05"][0]
    table.replace(create_df(spark, RAW_SCHEMA, [make_raw_row("new", 41)]), {"2026-06"})
    uncommitted_write_dir = str(Path(table.path, uncommitted_folder).parent)
    assert warehouse.open("raw").unused_folders(keep_versions=2) == [
        uncommitted_write_dir
    ]
    assert set(table.unused_folders(keep_versions=1)) == {
        uncommitted_write_dir,
        f"{table.path}/{old_june_folder}",
    }


def test_work_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_work_path(configured_session, "x").startswith(
        "hdfs:///shared/skyledger/app/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_local_work_path_falls_back_to_env_var_or_warehouse_dir(monkeypatch):
    context = SimpleNamespace(
        master="local[2]", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/catalog"}
    )
    monkeypatch.delenv(LOCAL_WORK_DIR_ENV_VAR, raising=False)
    assert new_work_path(session, "x").startswith("file:/catalog/skyledger/")
    monkeypatch.setenv(LOCAL_WORK_DIR_ENV_VAR, "/scratch")
    assert new_work_path(session, "x").startswith("/scratch/skyledger/")


def test_cleanup_deletes_only_intermediates_created_in_scope(spark, table):
    outer_df = materialize(table.read(), "outside")
    with discarding_intermediates(spark):
        scoped_df = materialize(outer_df, "inside")
        table.append(scoped_df)
    assert not Path(urlsplit(scoped_df.inputFiles()[0]).path).parent.exists()
    assert (outer_df.count(), table.read().count()) == (2, 4)
