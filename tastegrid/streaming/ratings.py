"""Streaming jobs over incoming ratings.

These jobs set no watermark because updates and duplicates can arrive arbitrarily late and must still be detected.
State therefore grows with the number of distinct user-item pairs. It is keyed by pair to avoid user or item skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tastegrid.functions.exact_sums import to_scaled_units, mean_contribution_sql
from tastegrid.operators.feedback import (
    IDS_NOT_NULL,
    item_user_counts,
    popularity_scores,
    valid_ratings,
)
from tastegrid.plans.ranking import top_n
from tastegrid.plans.staging import checkpoint
from tastegrid.sources.formats import parse_ratings
from tastegrid.sources.incremental import (
    BUCKETS,
    AppendTable,
    KeyedTable,
    highest_wins,
    summed,
)
from tastegrid.sources.store import VersionedStore
from tastegrid.streaming.runner import StreamJob, first_sightings


class RatingIngest(StreamJob):
    """Parses ``(line_no, line)`` rows and upserts each pair's latest rating. Malformed lines go to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = BUCKETS
    ) -> None:
        super().__init__(spark, output_dir)
        self._last_line_wins = highest_wins("line_no", "user_id", "item_id")
        self.ratings = KeyedTable(
            spark, f"{output_dir}/ratings", self._last_line_wins, "user_id", buckets
        )
        self.quarantine = AppendTable(spark, f"{output_dir}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_ratings(stream_df).drop("fields")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        malformed_df = batch_df.where(
            "verdict IN ('field_count', 'bad_id', 'bad_rating')"
        )
        self.quarantine.append(
            malformed_df.selectExpr("line_no", "line", "verdict"), batch_id
        )
        valid_df = batch_df.where("verdict = 'kept'").selectExpr(
            "user_id", "item_id", "rating", "line_no"
        )
        self.ratings.upsert(self._last_line_wins(valid_df), batch_id)

    def read(self) -> DataFrame:
        return self.ratings.read()


class UserMeans(StreamJob):
    """Incrementally maintains ``(user_id, n_items, user_mean)`` from a rating log.

    An update subtracts the pair's previous rating from the user's exact sum and adds the new one, so a batch never
    reads the user's other ratings. The state store holds each pair's first and current rating. The previous rating
    comes from ``revisions``, which stores only updated pairs, when a pair is updated more than once. Batches are
    ordered by start time, so the system clock must not move backwards between them.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = BUCKETS
    ) -> None:
        super().__init__(spark, output_dir)
        self._add_up = summed("n", "units")
        self.sums = KeyedTable(
            spark, f"{output_dir}/sums", self._add_up, "user_id", buckets
        )
        self.means = KeyedTable(
            spark,
            f"{output_dir}/means",
            highest_wins("batch", "user_id"),
            "user_id",
            buckets,
        )
        self.revisions = KeyedTable(
            spark,
            f"{output_dir}/revisions",
            highest_wins("seq", "pair"),
            "pair",
            buckets,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return pairs whose current rating arrived in this batch, with the ``original`` rating if it came earlier."""
        ratings = valid_ratings(stream_df).selectExpr("*", "now() AS batch_time")
        pairs = ratings.groupBy("user_id", "item_id").agg(
            expr(
                "max(struct(seq, rating, -unix_micros(batch_time) AS earliness)) AS current"
            ),
            expr(
                "max(struct(-unix_micros(batch_time) AS earliness, seq, rating)) AS first"
            ),
            expr("-unix_micros(max(batch_time)) AS earliness"),
        )
        return pairs.where("current.earliness = earliness").selectExpr(
            "struct(user_id, item_id) AS pair",
            "current.seq",
            "current.rating",
            "IF(first.earliness > earliness, first.rating, NULL) AS original",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must also be materialized, or the state store would not advance.
        batch_df = checkpoint(batch_df)
        updates = batch_df.where("original IS NOT NULL")
        previous_ratings = updates.selectExpr("pair", "original AS rating")
        if not self.revisions.is_empty():
            joined = updates.select("pair", "original").join(
                self.revisions.read(matching=updates), "pair", "left"
            )
            previous_ratings = joined.selectExpr(
                "pair", "nvl(rating, original) AS rating"
            )
        deltas = batch_df.selectExpr("pair.user_id", "1L AS n", "rating").union(
            previous_ratings.selectExpr("pair.user_id", "-1L", "-rating")
        )
        self.sums.upsert(self._add_up(to_scaled_units(deltas, "rating")), batch_id)

        sums = self.sums.read(matching=batch_df.select("pair.user_id"))
        by_user = sums.selectExpr(
            "*", "sum(n) OVER (PARTITION BY user_id) AS n_items"
        ).groupBy("user_id", "n_items")
        means = by_user.agg(
            expr(f"sum({mean_contribution_sql('n_items')}) AS user_mean")
        )
        self.means.upsert(means.selectExpr("*", f"{batch_id}L AS batch"), batch_id)
        # Commit revisions last so that a batch replayed after a partial failure still reads the previous ratings.
        self.revisions.upsert(updates.drop("original"), batch_id)

    def read(self) -> DataFrame:
        return self.means.read().drop("batch")


class ItemPopularity(StreamJob):
    """Maintains ``(item_id, n_users, score)``. Each batch republishes all scores because the scaling factor changes."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.scores = VersionedStore(spark, f"{output_dir}/scores")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return first_sightings(
            stream_df.where(IDS_NOT_NULL).select("user_id", "item_id"),
            "user_id",
            "item_id",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must also be materialized, or the state store would not advance.
        counts = checkpoint(item_user_counts(batch_df))
        if self.scores.has_batch(batch_id):
            return
        if self.scores.latest():
            counts = summed("n_users")(counts.union(self.read().drop("score")))
        with self.scores.publish(batch=batch_id) as version:
            version.write("scores", popularity_scores(counts).df)
        self.scores.prune()

    def read(self) -> DataFrame:
        return self.scores.current().read("scores")


class WeeklyTopItems(StreamJob):
    """Maintains weekly top items as ``(week, rank, item_id, n_users)``. Late rows update their event-time week."""

    def __init__(
        self, spark: SparkSession, output_dir: str, n: int = 5, buckets: int = BUCKETS
    ) -> None:
        super().__init__(spark, output_dir)
        self.n = n
        self.counts = KeyedTable(
            spark, f"{output_dir}/counts", summed("n_users"), "week", buckets
        )
        self.lists = KeyedTable(
            spark,
            f"{output_dir}/lists",
            highest_wins("batch", "week", "rank"),
            "week",
            buckets=1,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        week_start = "date_sub(to_date(rated_at), weekday(rated_at)) AS week"
        events = stream_df.where(f"{IDS_NOT_NULL} AND rated_at IS NOT NULL").selectExpr(
            week_start, "item_id", "user_id"
        )
        return first_sightings(events, *events.columns)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = checkpoint(
            batch_df.groupBy("week", "item_id").agg(expr("count(1) AS n_users"))
        )
        self.counts.upsert(deltas, batch_id)
        affected_counts = self.counts.read(matching=deltas)
        top_items = top_n(
            affected_counts, ["week"], [desc("n_users"), "item_id"], self.n
        )
        self.lists.upsert(
            top_items.selectExpr(
                "week", "rank", "item_id", "n_users", f"{batch_id}L AS batch"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.lists.read().drop("batch")
