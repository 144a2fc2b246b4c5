"""Streaming jobs over ``(id, vec)`` points. Each maintains a fixed-size summary."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.functions.arrays import to_matrix
from tastegrid.operators.centers import (
    Centers,
    assign_clusters,
    spread_out,
    farthest_first_traversal,
)
from tastegrid.operators.decomposition import Summary
from tastegrid.plans.folding import tree_reduce
from tastegrid.plans.staging import create_small_table
from tastegrid.sources.incremental import AppendTable
from tastegrid.sources.store import VersionedStore
from tastegrid.streaming.runner import StreamJob

COVARIANCE_SCHEMA = (
    "i int, j int, n_points long, mean_i double, mean_j double, covariance double"
)

# Coreset points retained per center. Higher values better approximate the centers of the full stream.
POINTS_PER_CENTER = 24


class ClusterStats(StreamJob):
    """Assigns points to fixed centers and maintains ``(cluster_id, n_points, mean_distance, max_distance)``."""

    def __init__(self, spark: SparkSession, output_dir: str, centers: Centers) -> None:
        super().__init__(spark, output_dir)
        self.centers = centers
        self.labels = AppendTable(spark, f"{output_dir}/labels")
        self.totals = VersionedStore(spark, f"{output_dir}/totals")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return assign_clusters(stream_df, self.centers).drop("vec")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.labels.append(batch_df, batch_id)
        if self.totals.has_batch(batch_id):
            return
        deltas = self.labels.last_batch().selectExpr(
            "cluster_id", "1L", "distance", "distance"
        )
        totals = (
            self._totals()
            .union(deltas)
            .groupBy("cluster_id")
            .agg(
                expr("sum(n_points) AS n_points"),
                expr("sum(total) AS total"),
                expr("max(longest) AS longest"),
            )
        )
        with self.totals.publish(batch=batch_id) as version:
            version.write("totals", totals)
        self.totals.prune()

    def read(self) -> DataFrame:
        return self._totals().selectExpr(
            "cluster_id",
            "n_points",
            "try_divide(total, n_points) AS mean_distance",
            "longest AS max_distance",
        )

    def _totals(self) -> DataFrame:
        if latest := self.totals.latest():
            return latest.read("totals")
        initial_exprs = ["0L AS n_points", "0D AS total", "double(NULL) AS longest"]
        return self.centers.table(self.spark).selectExpr("cluster_id", *initial_exprs)


class StreamingKCenter(StreamJob):
    """Maintains ``k`` well-separated centers by merging each batch into a bounded farthest-first coreset."""

    def __init__(self, spark: SparkSession, output_dir: str, k: int) -> None:
        super().__init__(spark, output_dir)
        self.k = k
        self.state = VersionedStore(spark, f"{output_dir}/state")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.state.has_batch(batch_id):
            return
        if latest := self.state.latest():
            batch_df = batch_df.union(latest.read("points"))
        coreset = tree_reduce(
            batch_df, partial(spread_out, size=POINTS_PER_CENTER * self.k)
        )
        with self.state.publish(batch=batch_id) as version:
            version.write(
                "points", self.spark.createDataFrame(coreset, batch_df.schema)
            )
        self.state.prune()

    def centers(self) -> Centers:
        return farthest_first_traversal(
            self.state.current().read("points").toArrow(), self.k
        ).in_id_order()

    def read(self) -> DataFrame:
        return self.centers().table(self.spark).drop("gap")


class StreamingCovariance(StreamJob):
    """Maintains running means and covariance. :meth:`summary` also provides the SVD and PCA of all points so far."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.state = VersionedStore(spark, f"{output_dir}/state")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.state.has_batch(batch_id):
            return
        summary = Summary.of(batch_df)
        if self.state.latest():
            summary = summary.merge(self.summary())
        factor = create_small_table(
            self.spark, list(enumerate(summary.factor)), "i int, vec array<double>"
        )
        with self.state.publish(batch=batch_id) as version:
            version.write("factor", factor)
        self.state.prune()

    def summary(self) -> Summary:
        return Summary(
            to_matrix(self.state.current().read("factor").toArrow().sort_by("i")["vec"])
        )

    def read(self) -> DataFrame:
        """Return ``(i, j, n_points, mean_i, mean_j, covariance)`` for the upper triangle (``i <= j``)."""
        summary, rows = self.summary(), []
        if summary.count:
            mean = summary.mean
            covariance = summary.covariance()
            upper_indices = zip(*np.triu_indices(len(mean)))
            rows = [
                (i, j, summary.count, mean[i], mean[j], covariance[i, j])
                for i, j in upper_indices
            ]
        return create_small_table(self.spark, rows, COVARIANCE_SCHEMA)
