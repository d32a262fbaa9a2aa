import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from greensward.errors import DataError
from greensward.sources.snapshots import CommitLog
from greensward.sources.tables import (
    MAX_RUNS,
    KeyedTable,
    register_table,
    read_layer_table,
    replace_table,
)
from tests.support.compare import column
from tests.support.shapes import make_bbox_ring

FAILING_ID_EXPR = "IF(id = 7, raise_error('lost'), id) AS id"


def test_failed_write_preserves_existing_table(spark, tmp_path):
    replace_table(spark.range(3), tmp_path)
    old_snapshot_df = read_layer_table(spark, tmp_path)
    with pytest.raises(Exception, match="lost"):
        replace_table(spark.range(9).selectExpr(FAILING_ID_EXPR), tmp_path)
    assert read_layer_table(spark, tmp_path).count() == 3
    replace_table(spark.range(5), tmp_path)
    assert (old_snapshot_df.count(), read_layer_table(spark, tmp_path).count()) == (
        3,
        5,
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(DataError, match="no stored table"):
        read_layer_table(spark, tmp_path)


def test_rejects_conflicting_commit(spark, tmp_path):
    first = CommitLog(spark, tmp_path)
    second = CommitLog(spark, tmp_path)
    first.commit({"by": "first"})
    with pytest.raises(FileExistsError):
        second.commit({"by": "second"})
    assert CommitLog(spark, tmp_path).latest == {"by": "first"}


def test_reregistered_table_reads_latest_snapshot(spark, tmp_path):
    for df in (
        spark.range(3),
        spark.range(5),
        spark.range(2).selectExpr("id", "'é' AS name"),
    ):
        replace_table(df, tmp_path / "with space")
        register_table(spark, tmp_path / "with space", "numbers")
        assert (
            sorted(spark.newSession().sql("SELECT * FROM numbers").collect())
            == df.collect()
        )
        assert spark.table("numbers").count() == df.count()


def test_managed_table_is_never_replaced(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    replace_table(spark.range(1), tmp_path)
    with pytest.raises(DataError, match="external"):
        register_table(spark, tmp_path, "precious")
    assert spark.table("precious").count() == 3


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(spark, tmp_path, ["id"], [F.desc("version")])
        table.replace(
            spark.range(200_000).selectExpr("id", "5 AS version", "'old' AS state")
        )
        return table

    @staticmethod
    def rows_on_disk(table_dir):
        return sum(
            pq.read_metadata(file).num_rows
            for file in table_dir.glob("snapshot-*/*.parquet")
        )

    def test_upsert_writes_only_incoming_rows(self, spark, table, tmp_path):
        table.upsert(
            spark.range(20).selectExpr("id", "int(id) AS version", "'new' AS state")
        )
        assert self.rows_on_disk(tmp_path) == 200_020
        assert table.read().count() == 200_000
        assert sorted(column(table.read().where("state = 'new'"), "id")) == list(
            range(5, 20)
        )

    def test_compacts_small_runs_without_rewriting_large_run(
        self, spark, table, tmp_path
    ):
        for batch_id in range(MAX_RUNS + 2):
            updates_df = spark.range(batch_id, batch_id + 3).union(
                spark.sql("SELECT bigint(NULL)")
            )
            table.upsert(
                updates_df.selectExpr("id", "5 AS version", f"'{batch_id}' AS state")
            )
        assert len(CommitLog(spark, tmp_path).latest["runs"]) < MAX_RUNS
        assert self.rows_on_disk(tmp_path) < 200_100
        updated_states = dict(
            table.read().where("state != 'old'")["id", "state"].collect()
        )
        assert updated_states == {
            n: str(min(n, batch_id)) for n in range(batch_id + 3)
        } | {None: str(batch_id)}

    def test_failed_upsert_leaves_table_unchanged(self, spark, table):
        with pytest.raises(Exception, match="lost"):
            table.upsert(
                spark.range(40).selectExpr(
                    FAILING_ID_EXPR, "9 AS version", "'new' AS state"
                )
            )
        assert table.read().groupBy("state").count().collect() == [("old", 200_000)]
