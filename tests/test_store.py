"""Tests for overwriting, merging into and appending to stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from streetloom.runtime import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_root,
)
from streetloom.sources.store import TableStore
from tests.helpers import create_df, collect_sorted

KEY_VALUE_SCHEMA = "key string, value int"


def test_table_can_be_overwritten_by_query_on_itself(spark, store):
    store.write("t", create_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA), srid=1)
    store.write("t", store.read("t").filter("value > 1"), srid=2)
    assert collect_sorted(store.read("t")) == [("b", 2)]
    assert (store.info("t").n_rows, store.info("t").properties) == (1, {"srid": 2})


def test_failed_write_preserves_existing_table(spark, store):
    store.write("t", create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="disk on fire"):
        store.write(
            "t",
            store.read("t").withColumn(
                "value", raise_error("disk on fire").cast("int")
            ),
        )
    assert collect_sorted(store.read("t")) == [("a", 1)]


def test_merge_replaces_and_deletes_only_given_keys(spark, store):
    store.write(
        "t",
        create_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], KEY_VALUE_SCHEMA),
    )
    merged_df = store.merge(
        "t",
        create_df(spark, [("a", 9)], KEY_VALUE_SCHEMA),
        ["key"],
        create_df(spark, [("a",), ("b",)], "key string"),
    )
    assert collect_sorted(merged_df) == [("a", 9), ("c", 4)]


def test_merge_rewrites_only_affected_buckets(spark, store):
    store.merge(
        "t",
        create_df(spark, [(f"k{i}", i) for i in range(100)], KEY_VALUE_SCHEMA),
        ["key"],
    )
    files_before = set(store.read("t").inputFiles())
    merged_df = store.merge(
        "t", create_df(spark, [("k7", -1), ("k7", -2)], KEY_VALUE_SCHEMA), ["key"]
    )
    assert (len(files_before), len(files_before - set(merged_df.inputFiles()))) == (
        8,
        1,
    )
    assert store.info("t").n_rows == merged_df.count() == 101
    matched_df = store.read_keys("t", create_df(spark, [("k7",)], "key string"))
    assert (collect_sorted(matched_df), len(matched_df.inputFiles())) == (
        [("k7", -2), ("k7", -1)],
        1,
    )


def test_transaction_commits_tables_atomically(spark, store):
    reader = TableStore(spark, store.root.uri)
    with store.transaction():
        store.write("a", spark.range(1))
        store.write("b", store.read("a"))
        assert reader.info("a") is None
    assert (reader.info("a").n_rows, reader.info("b").n_rows) == (1, 1)


def test_store_compacts_appends_and_prunes_only_its_own_stale_versions(
    spark, store, tmp_path
):
    TableStore(spark, store.root.uri).append("t", spark.range(1), 0)
    for batch_id in range(1, 10):
        store.append("t", spark.range(batch_id, batch_id + 1), batch_id)
    store.prune("t")
    assert sorted(path.name for path in (tmp_path / "tables/t").iterdir()) == [
        f"v{n:06d}" for n in (1, 8, 9, 10)
    ]
    assert (collect_sorted(store.read("t")), store.info("t").n_rows) == (
        [(i,) for i in range(10)],
        10,
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [lambda: materialize(outer_df)]),
        ]
        files = [
            Path(uri.removeprefix("file:"))
            for df in scoped_dfs
            for uri in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 1


def test_append_is_idempotent_for_replayed_batches(spark, store):
    for batch_id in (0, 1, 1, 0):
        store.append(
            "t", create_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id
        )
    assert collect_sorted(store.read("t")) == [("a", 0), ("a", 1)]
    assert store.info("t").n_rows == 2


def test_rejects_unknown_and_unsafe_table_names(store):
    with pytest.raises(LookupError):
        store.read("absent")
    with pytest.raises(ValueError):
        store.begin("../elsewhere")


def test_warns_when_shared_root_is_local_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path))
    with pytest.warns(RuntimeWarning, match="every executor must have mounted"):
        get_shared_root(spark)


def test_scratch_tables_are_written_under_shared_root(spark):
    root = get_shared_root(spark).uri.removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())
