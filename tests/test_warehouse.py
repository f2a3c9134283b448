from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import sorted_rows
from tests.support.plans import get_executed_plan
from tests.support.rows import at
from tripmart.functions.clock import in_months
from tripmart.operators.dedup import least_row
from tripmart.operators.joins import Lookup
from tripmart.operators.literals import create_small_dataframe
from tripmart.plans.layout import compact
from tripmart.schema import Table
from tripmart.storage.merge import (
    append_new,
    merge,
    replace_keys,
    stored_keys,
    exclude_keys,
)
from tripmart.storage.scratch import shared_folder

NUMBERS = Table("numbers", key=("id",))
DATED = Table("dated", key=("id",), month_of="time")


def make_dated_df(spark, *rows):
    parsed_rows = [(key, rank, at(time)) for key, rank, time in rows]
    return create_small_dataframe(
        spark, parsed_rows, "id int, rank int, time timestamp_ntz"
    )


def test_readers_see_only_committed_versions(spark, warehouse):
    warehouse.publish({NUMBERS: spark.range(2)})
    initial_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.append(NUMBERS, spark.range(2, 5))
        assert (txn.read(NUMBERS).count(), warehouse.read(NUMBERS).count()) == (5, 2)
    assert warehouse.read(NUMBERS).count() == 5
    assert (
        initial_snapshot.read(NUMBERS).count()
        == warehouse.snapshot(1).read(NUMBERS).count()
        == 2
    )


def test_failed_transaction_commits_nothing(spark, warehouse):
    with pytest.raises(ValueError, match="holds"), warehouse.transaction() as txn:
        txn.append(NUMBERS, spark.range(2))
        txn.append(NUMBERS, spark.range(2).selectExpr("string(id) AS id"))
    with pytest.raises(LookupError):
        warehouse.read(NUMBERS)


def test_conflicting_commit_fails_without_overwriting_concurrent_write(
    spark, warehouse
):
    with pytest.raises(FileExistsError), warehouse.transaction() as txn:
        txn.append(NUMBERS, spark.range(2))
        warehouse.publish({NUMBERS: spark.range(7)})
    assert warehouse.read(NUMBERS).count() == 7


def test_append_new_skips_keys_that_exist_in_other_partitions(spark, warehouse):
    warehouse.publish({DATED: make_dated_df(spark, (1, 0, "2024-01-05"), (2, 0, None))})
    with warehouse.transaction() as txn:
        write_result = append_new(
            txn,
            DATED,
            make_dated_df(spark, *((key, 1, "2024-02-05") for key in (1, 2, 3))),
        )
    assert (write_result.row_count, write_result.periods) == (1, {"2024-02"})
    assert sorted_rows(warehouse.read(DATED)["id", "rank"]) == [(1, 0), (2, 0), (3, 1)]


def test_merge_moves_keys_between_partitions_and_preserves_unaffected_files(
    spark, warehouse
):
    warehouse.publish(
        {
            DATED: make_dated_df(
                spark, (1, 9, "2024-01-05"), (2, 9, "2024-02-05"), (3, 9, None)
            )
        }
    )
    february_files = set(warehouse.read(DATED, ["2024-02"]).inputFiles())
    with warehouse.transaction() as txn:
        updates_df = make_dated_df(spark, (1, 0, "2024-02-06"), (3, 0, "2024-03-06"))
        write_result = merge(txn, DATED, updates_df, lambda df: least_row(df, ["id"]))

    assert write_result.periods == {"2024-01", "2024-02", "2024-03", "Unknown"}
    assert warehouse.snapshot().periods(DATED) == {"2024-02", "2024-03"}
    assert february_files < set(warehouse.read(DATED).inputFiles())
    assert sorted_rows(warehouse.read(DATED)["id", "rank"]) == [(1, 0), (2, 9), (3, 0)]


def test_stored_keys_are_not_shuffled_when_broadcast_is_disabled(
    spark, warehouse, as_if_huge
):
    def append_keys(*keys):
        with warehouse.transaction() as txn:
            write_result = append_new(
                txn,
                DATED,
                make_dated_df(spark, *((key, 0, "2024-01-05") for key in keys)),
            )
        return sorted(row.id for row in write_result.read().collect())

    def count_indexed_keys():
        return spark.read.parquet(f"{warehouse.root}/_keys/{DATED.name}/*").count()

    assert [append_keys(1, 2), append_keys(2, 3), append_keys(1, 3, 4)] == [
        [1, 2],
        [3],
        [4],
    ]
    incoming_keys = Lookup(
        make_dated_df(spark, (4, 0, None), (5, 0, None)).select("id")
    )
    with warehouse.transaction() as txn, stored_keys(
        txn, DATED, incoming_keys
    ) as existing_keys:
        new_keys = exclude_keys(incoming_keys.table, existing_keys)
        assert get_executed_plan(new_keys).count(
            "Exchange"
        ) == 1 and "Bucketed: true" in get_executed_plan(new_keys)
        assert sorted_rows(new_keys) == [(5,)]
    assert count_indexed_keys() == 4

    with warehouse.transaction() as txn:
        replace_keys(txn, DATED, incoming_keys.table, make_dated_df(spark))
    assert append_keys(3, 4) == [4]


@pytest.mark.parametrize("further_years", [0, 100])
def test_month_filter_includes_last_microsecond_of_month(spark, further_years):
    times = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        None,
    ]
    df = make_dated_df(spark, *((i, 0, time) for i, time in enumerate(times)))
    months = [
        "2024-01",
        "Unknown",
        *(f"{1800 + year}-06" for year in range(further_years)),
    ]
    assert sorted_rows(df.filter(in_months("time", months)).select("id")) == [
        (1,),
        (2,),
        (4,),
    ]
    assert df.filter(in_months("time", [])).isEmpty()


def test_catalog_views_expose_registered_version_to_other_sessions(spark, warehouse):
    def read_views():
        reader_session = spark.newSession()
        return [
            sorted_rows(reader_session.table(f"mart.{table.name}"))
            for table in (NUMBERS, DATED)
        ]

    spark.sql("CREATE DATABASE mart")
    df = make_dated_df(spark, (1, 0, "2024-01-05"), (2, 0, None))
    warehouse.publish({NUMBERS: spark.range(0), DATED: df})
    warehouse.snapshot().register_views("mart")
    warehouse.publish({NUMBERS: spark.range(1)})
    assert read_views() == [[], sorted_rows(df)]

    warehouse.snapshot().register_views("mart")
    assert read_views() == [[(0,)], sorted_rows(df)]


def test_compaction_rewrites_only_partitions_with_multiple_loads(spark, warehouse):
    warehouse.publish(
        {DATED: make_dated_df(spark, (1, 0, "2024-01-05"), (2, 0, "2024-02-05"))}
    )
    with warehouse.transaction() as txn:
        txn.append(DATED, make_dated_df(spark, (3, 0, "2024-01-02")))
    before = warehouse.snapshot()

    assert [compact(warehouse, DATED) for _ in range(2)] == [["2024-01"], []]
    assert sorted_rows(warehouse.read(DATED)) == sorted_rows(before.read(DATED))
    assert [row.id for row in warehouse.read(DATED, ["2024-01"]).collect()] == [3, 1]
    assert warehouse.snapshot().folders(DATED, ["2024-02"]) == before.folders(
        DATED, ["2024-02"]
    )


def test_unused_folders_match_files_unreferenced_by_retained_versions(spark, warehouse):
    warehouse.publish(
        {
            DATED: make_dated_df(spark, (1, 0, "2024-01-05"), (2, 0, "2024-02-05")),
            NUMBERS: spark.range(1),
        }
    )
    with warehouse.transaction() as txn:
        txn.replace(DATED, make_dated_df(spark, (1, 1, "2024-01-05")), ["2024-01"])
    with pytest.raises(OSError), warehouse.transaction() as txn:
        txn.append(NUMBERS, spark.range(1))
        raise OSError("simulated stop")

    def list_parquet_files(*folders):
        return {
            f"file://{path}"
            for folder in folders
            for path in Path(folder).rglob("*.parquet")
        }

    for retained_versions in ([2], [1, 2]):
        dfs = [
            warehouse.snapshot(version).read(table)
            for version in retained_versions
            for table in (DATED, NUMBERS)
        ]
        unreferenced = list_parquet_files(warehouse.root) - {
            path for df in dfs for path in df.inputFiles()
        }
        assert (
            unreferenced
            and list_parquet_files(*warehouse.unused_folders(len(retained_versions)))
            == unreferenced
        )


def session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///scratch"]


def test_checkpoint_dir_is_optional_only_in_local_mode():
    session, checkpoint_dirs = session_stub("local[4]", {})
    assert [shared_folder(session)] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_stub("yarn", {})[0])
