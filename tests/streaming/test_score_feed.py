from random import Random

import pytest
from pyspark.sql import functions as F

from stayscore.sql_definitions import sql_definitions
from stayscore.streaming.score_feed import stream_risk_alerts
from stayscore.streaming.score_history import SCORE_FIELDS, SERIES_KEY, ScoreHistory
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.frames import as_dict, make_df
from tests.support.tables import score, write_tables

HOURS_PER_WEEK = 7 * 24


def ingest_and_assert_matches_sql(spark, base_dir, rows):
    data_dir = write_tables(base_dir, score_log=rows)
    alerts_df = stream_risk_alerts(spark, data_dir, str(base_dir / "output"))
    assert_same_rows(
        alerts_df, run_sql(sql_definitions()["stream_risk_alerts"], data_dir)
    )


def test_late_scores_add_update_and_retract_alerts(spark, tmp_path):
    def ingest_scores(*scores):
        rows = [
            score(score_id, probability, hours=score_id)
            for score_id, probability in scores
        ]
        data_dir = write_tables(tmp_path, score_log=rows)
        alerts_df = stream_risk_alerts(spark, data_dir, str(tmp_path / "output"))
        return as_dict(alerts_df, "score_id", "previous_probability")

    assert ingest_scores((10, 0.9), (20, 0.5), (30, 0.6), (40, 0.1), (50, 0.7)) == {
        30: 0.5,
        50: 0.1,
    }
    assert ingest_scores((5, 0.2), (25, 0.3), (45, 0.8), (50, 0.7)) == {
        10: 0.2,
        30: 0.3,
        45: 0.1,
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_is_spread_across_partitions_in_later_batches(spark, tmp_path):
    rng = Random(0)
    customer_ids = [rng.choice([1, rng.randrange(300)]) for _ in range(3_000)]
    rows = [
        score(n, rng.random(), "No", customer_id, hours=n / 3)
        for n, customer_id in enumerate(customer_ids)
    ]
    for batch_id in range(2):
        ingest_and_assert_matches_sql(spark, tmp_path, rows[batch_id::3])

    history = ScoreHistory(spark, str(tmp_path / "output" / "history"))
    batch_df = make_df(spark, "score_log", rows[2::3]).select(
        *SERIES_KEY, *SCORE_FIELDS
    )
    neighbours = (
        history.neighbours(batch_df, 2)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        neighbours[neighbours.customer_id == 1].task.value_counts(normalize=True).max()
        < 0.25
    )
    ingest_and_assert_matches_sql(spark, tmp_path, rows[2::3])


def test_week_partitions_before_late_score_are_pruned(spark, tmp_path):
    def corrupt_oldest_partitions(count):
        for partition_dir in sorted(
            (tmp_path / "output" / "history" / "links").glob("week=*")
        )[:count]:
            for file in partition_dir.glob("*.parquet"):
                file.write_text("made unreadable for the test")

    ingest_and_assert_matches_sql(
        spark, tmp_path, [score(1, 0.9), score(2, 0.9, hours=9 * HOURS_PER_WEEK)]
    )
    corrupt_oldest_partitions(1)
    ingest_and_assert_matches_sql(
        spark, tmp_path, [score(3, 0.2, hours=3 * HOURS_PER_WEEK)]
    )
    corrupt_oldest_partitions(2)
    late = score(4, 0.7, hours=6 * HOURS_PER_WEEK)
    on_time = score(5, 0.1, hours=10 * HOURS_PER_WEEK)
    ingest_and_assert_matches_sql(spark, tmp_path, [late, on_time])
    corrupt_oldest_partitions(99)
    ingest_and_assert_matches_sql(
        spark, tmp_path, [score(6, 0.8, hours=10 * HOURS_PER_WEEK + 1)]
    )
