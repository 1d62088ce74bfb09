from pathlib import Path

from haulcast.llm.frames import store, materialize_bucketed, materialize_with_cleanup
from haulcast.runtime import map_concurrently, resolve_shared_dir
from tests.support import get_physical_plan, rows


def test_cleanup_deletes_only_intermediate_tables(spark):
    def list_table_paths() -> set[Path]:
        return set(Path(resolve_shared_dir(spark)).glob("haulcast-*"))

    def build_doubled_ids():
        intermediate_df = materialize_with_cleanup(
            spark, lambda: store(existing_df.filter("id > 0"))
        )
        return store(intermediate_df.selectExpr("2 * id AS id"))

    existing_df = store(spark.range(3))
    paths_before = list_table_paths()
    assert rows(materialize_with_cleanup(spark, build_doubled_ids)) == [(2,), (4,)]
    assert (
        paths_before < list_table_paths()
        and len(list_table_paths() - paths_before) == 1
        and existing_df.count() == 3
    )


def test_concurrent_store_leaves_spark_conf_unchanged(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert map_concurrently(
        spark, lambda size: store(spark.range(size)).count(), range(8)
    ) == list(range(8))
    assert spark.conf.get(conf_key) == "false"


def test_grouping_by_bucket_key_avoids_shuffle(spark):
    counts_df = (
        materialize_bucketed(spark.range(100).selectExpr("id % 10 AS key"), ["key"])
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in get_physical_plan(counts_df) and rows(counts_df) == [
        (key, 10) for key in range(10)
    ]
    assert not spark.catalog.listTables()
