"""Bucket the static side of a repeated join, so that only the changing side is shuffled."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastegrid.plans.joins import replicate_across_salts, find_hot_keys, add_salt
from tastegrid.plans.limits import num_chunks, get_shuffle_partitions, get_rows_per_task
from tastegrid.plans.staging import checkpoint, new_scratch_path

# Fact rows are streamed, so a task can process this many times more of them than in-memory build-side rows.
STREAM_TO_BUILD_RATIO = 8


def in_buckets(
    df: DataFrame, buckets: int, keys: Sequence[str], is_dealt: bool = False
) -> DataFrame:
    """Write a bucketed table and read it back. It is briefly registered in the catalog so Spark sees the bucketing.

    Set ``is_dealt`` if ``df`` is already partitioned by these buckets: it needs no shuffle to get one file per bucket.
    """
    spark = df.sparkSession
    table_name = f"tastegrid_buckets_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (df if is_dealt else df.repartition(buckets, *keys)).write.bucketBy(
        buckets, *keys
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it keeps the files and the resolved DataFrame can still read them.
        spark.sql(f"DROP TABLE {table_name}")


@dataclass(frozen=True)
class Bucketed:
    """A Parquet fact table in the staging directory, bucketed by ``key`` and a salt that splits the ``hot`` keys."""

    df: DataFrame
    key: str
    hot: DataFrame

    @classmethod
    def store(cls, fact_df: DataFrame, key: str, num_keys: int) -> Bucketed:
        """Salt and bucket the fact table, shuffling it once."""
        spark = fact_df.sparkSession
        hot_keys = checkpoint(find_hot_keys(fact_df, key))
        min_buckets = num_chunks(
            max(num_keys, fact_df.count() // STREAM_TO_BUILD_RATIO),
            get_rows_per_task(spark),
        )
        salted = add_salt(fact_df, key, hot_keys)
        return cls(
            in_buckets(
                salted, max(get_shuffle_partitions(spark), min_buckets), [key, "_salt"]
            ),
            key,
            hot_keys,
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Inner hash join to a table with one row per key. That table is the build side; the buckets are streamed."""
        replicated = replicate_across_salts(lookup_df, self.key, self.hot)
        return self.df.join(replicated.hint("shuffle_hash"), [self.key, "_salt"]).drop(
            "_salt"
        )
