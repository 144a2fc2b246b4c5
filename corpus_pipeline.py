"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns. See each stage's operator
for how it handles null or empty text, null or duplicate ids, and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm.examples import filter_below_threshold
from tastegrid.llm.near_duplicates import drop_near_duplicates
from tastegrid.llm.packing import pack_sequences
from tastegrid.llm.pii import extract_pii
from tastegrid.llm.queries import (
    TOXICITY_THRESHOLD,
    read_documents,
    read_training_labels,
    build_training_pieces,
)
from tastegrid.llm.substrings import drop_repeated_passages
from tastegrid.llm.toxicity import fit_toxicity
from tastegrid.plans.staging import new_scratch_path
from tastegrid.sources.files import HadoopDirectory


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels.toxic``. Drops nothing if there are no labels."""
    return filter_below_threshold(
        docs,
        fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")),
        TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and drop documents this empties."""
    return drop_repeated_passages(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII match with its type name. No documents are dropped."""
    return extract_pii(docs).redacted()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 4,096-token sequence and its token ``ids``."""
    return pack_sequences(build_training_pieces(docs)).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, through Parquet tables in a new folder under ``spark.checkpoint.dir``.

    A stage's table is removed once the next one is whole.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    previous_stage = None
    for name, transform in STAGES:
        result = transform(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        if previous_stage:
            HadoopDirectory(spark, scratch_dir).remove(previous_stage)
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
        previous_stage = name
    return docs
