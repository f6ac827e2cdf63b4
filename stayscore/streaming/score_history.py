"""Score history, stored so that a new score's neighbours can be found without a full scan.

A *series* is the scores of one model for one customer. The heads table holds the latest score of
each series, which is enough for in-order scores. The links table holds every score with its
predecessor, partitioned by week. A late score therefore reads only the partitions from its own week
onwards: the oldest score in that range already carries its predecessor.

Tables are used instead of streaming state, where a hot customer key would become one huge entry.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.execution import (
    broadcast_if_small,
    cached,
    run_concurrently,
    materialize,
)
from stayscore.operators.ordering import (
    is_hot_key,
    slice_count,
    with_previous_row,
    with_range_slices,
)
from stayscore.sources.storage import list_names
from stayscore.streaming.tables import AggregateTable

SERIES_KEY = ["model_id", "customer_id"]
SCORE_ORDER = ["scored_at", "score_id"]
SCORE_FIELDS = [*SCORE_ORDER, "probability"]

_SERIES_FIELDS = "model_id bigint, customer_id bigint"
_SCORE_TYPE = "struct<scored_at: timestamp_ntz, score_id: bigint, probability: double>"


class ScoreHistory:
    """Score history stored in a directory and appended to by each micro-batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._links = f"{root}/links"
        heads_schema = f"{_SERIES_FIELDS}, last {_SCORE_TYPE}, scores bigint"
        self._heads = AggregateTable(
            spark, f"{root}/heads", heads_schema, _merge_series_summaries
        )

    @contextmanager
    def insert(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Write a batch and yield the scores whose ``previous`` score it sets or changes.

        These are the batch's scores, flagged ``is_new``, and existing scores that now directly
        follow one of them. Replaying a batch yields the same rows.
        """
        with ExitStack() as caches:
            new_scores = caches.enter_context(cached(batch_df.distinct()))
            scores = new_scores.withColumn("is_new", F.lit(True))
            if batch_id > 0:
                existing = caches.enter_context(
                    cached(self.neighbours(new_scores, batch_id))
                )
                scores = scores.unionByName(existing.withColumn("is_new", F.lit(False)))
            linked = caches.enter_context(cached(_link_new_scores(scores)))
            heads = new_scores.withColumns(
                {"last": F.struct(*SCORE_FIELDS), "scores": F.lit(1)}
            )
            write_heads = partial(
                self._heads.add, _merge_series_summaries(heads), batch_id
            )
            run_concurrently(
                self._spark,
                [partial(self._append_links, linked, batch_id), write_heads],
            )
            yield linked

    def neighbours(self, new_scores: DataFrame, batch_id: int) -> DataFrame:
        """Return scores from earlier batches that may be adjacent to ``new_scores`` in a series."""
        batch_series = new_scores.groupBy(*SERIES_KEY).agg(
            F.min(F.struct(*SCORE_FIELDS)).alias("oldest")
        )
        heads = self._heads.read_before(batch_id)
        series = materialize(
            heads.join(broadcast_if_small(materialize(batch_series)), SERIES_KEY)
        )
        is_late = F.col("oldest") <= F.col("last")
        in_order_heads = series.filter(~is_late).select(*SERIES_KEY, "last.*")
        since = F.col("oldest.scored_at").alias("since")
        late_series = series.filter(is_late).select(*SERIES_KEY, "scores", since)
        first_week, total_scores = late_series.agg(
            F.min(_week_index(F.col("since"))), F.sum("scores")
        ).first()
        if first_week is None:
            return in_order_heads

        links = self._read_links(first_week, batch_id)
        if series.isLocal():
            matched_links = links.join(F.broadcast(late_series), SERIES_KEY)
        else:
            # Safe to broadcast: there are always fewer series above this threshold than slices.
            is_hot = F.col("scores") > total_scores / slice_count(self._spark)
            hot_series = F.broadcast(late_series.filter(is_hot))
            other_links = links.join(hot_series, SERIES_KEY, "left_anti").join(
                late_series.filter(~is_hot), SERIES_KEY
            )
            matched_links = links.join(hot_series, SERIES_KEY).unionByName(other_links)
        # Generator output is reshuffled, which spreads a long series across partitions.
        endpoints = [
            F.struct(*SERIES_KEY, f"{column}.*") for column in ("score", "previous")
        ]
        recent_links = matched_links.filter(F.col("score.scored_at") >= F.col("since"))
        recent_scores = recent_links.select(F.inline(F.array(*endpoints)))
        return in_order_heads.unionByName(
            recent_scores.dropna(subset="score_id").distinct()
        )

    def _append_links(self, linked_scores: DataFrame, batch_id: int) -> None:
        """Append links by week. Failures and retries only leave duplicates, which readers drop."""
        links = linked_scores.select(
            *SERIES_KEY,
            F.struct(*SCORE_FIELDS).alias("score"),
            F.col("previous").dropFields("is_new").alias("previous"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            _week_index(F.col("scored_at")).alias("week"),
        )
        links.hint("rebalance", "week").write.parquet(
            self._links, "append", partitionBy="week"
        )

    def _read_links(self, first_week: int, batch_id: int) -> DataFrame:
        partitions = [
            name
            for name in list_names(self._spark, self._links)
            if name.startswith("week=")
        ]
        recent_partitions = [
            name for name in partitions if int(name.removeprefix("week=")) >= first_week
        ]
        schema = f"{_SERIES_FIELDS}, score {_SCORE_TYPE}, previous {_SCORE_TYPE}, batch_id bigint"
        paths = [f"{self._links}/{name}" for name in recent_partitions]
        links = self._spark.read.schema(schema).parquet(*paths)
        return links.filter(F.col("batch_id") < batch_id)


def _week_index(timestamp: Column) -> Column:
    return F.floor(F.unix_date(timestamp.cast("date")) / 7)


def _merge_series_summaries(heads: DataFrame) -> DataFrame:
    return heads.groupBy(*SERIES_KEY).agg(
        F.max("last").alias("last"), F.sum("scores").alias("scores")
    )


def _link_new_scores(scores: DataFrame) -> DataFrame:
    """Add the ``previous`` column and keep scores that are new or directly follow a new score.

    Series with a hot customer key are split into time slices to spread them across tasks. A new
    duplicate sorts directly after the existing score, so it never counts as a prediction change.
    """
    is_hot = is_hot_key(scores, "customer_id")
    seconds = F.expr("cast(scored_at - timestamp_ntz'2000-01-01' AS decimal(18, 6))")
    sliced = with_range_slices(
        scores.filter(is_hot), seconds, F.col("score_id")
    ).unionByName(scores.filter(~is_hot), allowMissingColumns=True)
    linked = with_previous_row(
        sliced, SERIES_KEY, [*SCORE_ORDER, "is_new"], [*SCORE_FIELDS, "is_new"]
    )
    return linked.filter(F.col("is_new") | F.col("previous.is_new"))
