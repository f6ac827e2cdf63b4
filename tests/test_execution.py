import threading

import pytest

from stayscore import execution
from tests.support.frames import sorted_rows


def test_collect_if_small_respects_row_limit(spark):
    assert len(execution.collect_if_small(spark.range(5), 5)) == 5
    assert execution.collect_if_small(spark.range(6), 5) is None


def test_small_result_is_materialized_as_local_dataframe(spark):
    assert execution.materialize(spark.range(3)).isLocal()


def test_large_result_is_materialized_to_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 2)
    result_df = execution.materialize(spark.range(3))
    assert sorted_rows(result_df) == [(0,), (1,), (2,)]
    assert spark.conf.get("spark.checkpoint.dir") in result_df.inputFiles()[0]


def test_cached_unpersists_on_error(spark):
    df = spark.range(11)
    with pytest.raises(KeyError), execution.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_cached_preserves_existing_cache(spark):
    with execution.cached(spark.range(12)) as df:
        with execution.cached(df):
            pass
        assert df.storageLevel.useMemory


def test_repartitions_only_skewed_medium_sized_dataframes(spark):
    tiny_df = spark.range(9, numPartitions=1)
    skewed_df, balanced_df = (
        spark.range(10**6, numPartitions=num_partitions) for num_partitions in (1, 8)
    )
    assert execution.repartition_for_parallelism(tiny_df) is tiny_df
    assert execution.repartition_for_parallelism(balanced_df) is balanced_df
    assert execution.repartition_for_parallelism(skewed_df).rdd.getNumPartitions() == 8
    assert execution.repartition_for_parallelism(skewed_df, rows=10**9) is skewed_df


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert execution.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_actions_with_large_caches_run_sequentially(spark):
    thread_ids = execution.run_concurrently(
        spark, [threading.get_ident] * 2, cached_rows=10**12
    )
    assert thread_ids == [threading.get_ident()] * 2


def test_broadcasts_only_dataframes_known_to_be_small(spark):
    local_df = execution.materialize(spark.range(3))
    stored_df = execution.stored(spark.range(3))
    assert execution.broadcast_if_small(local_df) is not local_df
    assert execution.broadcast_if_small(stored_df) is stored_df
    assert execution.broadcast_if_small(stored_df, max_rows=2) is stored_df
    assert execution.broadcast_if_small(stored_df, max_rows=3) is not stored_df


@pytest.mark.parametrize("limit", [2, 100])
def test_materialize_computes_once_regardless_of_size(spark, monkeypatch, limit):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", limit)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    assert (
        execution.materialize(
            spark.range(9).mapInArrow(count_rows, "id bigint")
        ).count()
        == 9
    )
    assert rows_processed.value == 9
