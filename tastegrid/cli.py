"""Command-line interface for the batch jobs. Each command prints the directory of its published output version."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from tastegrid.jobs import clustering, collaborative, matrices, ranking
from tastegrid.operators import neighborhood
from tastegrid.operators.feedback import implicit_positives
from tastegrid.operators.matrices import infer_vector_dim, valid_rows
from tastegrid.operators.schedule import TrainingSettings
from tastegrid.operators.sparse import SparseMatrix, sum_upper_triangle
from tastegrid.operators.spectral import leading_eigenpairs
from tastegrid.session import build_session
from tastegrid.sources.store import Version


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    print(args.run(build_session(args.master), args).folder)


def _run_cluster(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Choose k centers for a points file and report the average cluster diameter."""
    return clustering.cluster_points_file(
        spark, args.points_file, args.k, args.output, args.dim
    )


def _run_group_diameters(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Compute the exact diameter of each group in a Parquet table of vectors, and the average diameter."""
    df = spark.read.parquet(args.vector_table)
    return clustering.evaluate_grouping(
        df, args.group_column, args.output, args.dim, args.vector_column
    )


def _run_recommend_user(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Generate user-based and item-based top-N recommendations for one user from a ratings file."""
    options = args.targets, args.pool, args.neighbors, args.top
    return collaborative.recommend_for_user(
        spark, args.ratings_file, args.user, args.output, *options
    )


def _run_recommend_all(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Generate top-N recommendations for all users from a Parquet rating log."""
    rating_log = spark.read.parquet(args.rating_log)
    limits = (args.neighbors, args.top)
    if args.method == "user":
        return collaborative.publish_user_based(
            rating_log, args.output, args.targets, *limits
        )
    if args.method == "latent":
        return collaborative.publish_latent(
            rating_log, args.output, args.targets, args.factors, *limits
        )
    return collaborative.publish_item_based(
        rating_log, args.output, args.targets, args.pool, *limits
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Update item-based recommendations with a numbered batch of a Parquet rating log, and report the changes."""
    options = args.targets, args.pool, args.neighbors, args.top
    return collaborative.refresh_item_based(
        spark.read.parquet(args.rating_log), args.batch, args.output, *options
    )


def _run_score_file(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Train a ranking model on an interactions file and score a request file."""
    files = args.training_file, args.request_file
    return ranking.score_request_file(
        spark, *files, args.output, _build_training_settings(args)
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Train a ranking model on a Parquet rating log, or resume an interrupted training run."""
    positives = implicit_positives(spark.read.parquet(args.rating_log))
    return ranking.train_model(positives, args.output, _build_training_settings(args))


def _run_recommend_unseen(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Train on a Parquet rating log up to a cutoff date, recommend unseen items per user and count holdout hits."""
    rating_log = spark.read.parquet(args.rating_log)
    return ranking.recommend_unseen(
        rating_log, args.cutoff, args.output, args.top, _build_training_settings(args)
    )


def _run_analyze_matrix(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Compute Gram matrices, SVD, approximations and projections of a Parquet table of vectors."""
    df = spark.read.parquet(args.matrix_table)
    rows = valid_rows(df, args.id_column, args.dim or infer_vector_dim(df))
    return matrices.analyze_matrix(rows, args.output)


def _run_reduce_matrix(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Reduce a matrix of any width, stored in Parquet as (id, vec) or (id, dim, value), to k components."""
    df = spark.read.parquet(args.matrix_table).withColumnRenamed(args.id_column, "id")
    matrix = (
        valid_rows(df, "id", args.dim or infer_vector_dim(df))
        if "vec" in df.columns
        else df
    )
    return matrices.reduce_matrix(matrix, args.k, args.output)


def _run_eigenpairs(spark: SparkSession, args: argparse.Namespace) -> Version:
    """Find the leading eigenpairs of a symmetric matrix given as a Parquet table of i, j and weight."""
    matrix = SparseMatrix.symmetric(
        sum_upper_triangle(spark.read.parquet(args.cell_table))
    )
    return matrices.publish_eigenpairs(
        leading_eigenpairs([matrix], args.k), args.output
    )


def _build_training_settings(args: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(args, name) for name in asdict(TrainingSettings())}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *inputs: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in (*inputs, "output"):
            subparser.add_argument(arg_name)
        subparser.set_defaults(run=handler)
        return subparser

    cluster = add_command("cluster", _run_cluster, "points_file")
    groups = add_command("group-diameters", _run_group_diameters, "vector_table")
    recommend_user = add_command("recommend-user", _run_recommend_user, "ratings_file")
    recommend_all = add_command("recommend-all", _run_recommend_all, "rating_log")
    refresh = add_command("refresh", _run_refresh, "rating_log")
    score_file = add_command(
        "score-file", _run_score_file, "training_file", "request_file"
    )
    train = add_command("train", _run_train, "rating_log")
    unseen = add_command("recommend-unseen", _run_recommend_unseen, "rating_log")
    analyze = add_command("analyze-matrix", _run_analyze_matrix, "matrix_table")
    reduction = add_command("reduce-matrix", _run_reduce_matrix, "matrix_table")
    eigenpairs = add_command("eigenpairs", _run_eigenpairs, "cell_table")

    cluster.add_argument("-k", type=int, required=True, help="number of centres")
    eigenpairs.add_argument("-k", type=int, default=1, help="number of eigenpairs")
    recommend_user.add_argument("--user", type=int, required=True)
    recommend_all.add_argument(
        "--method", choices=["user", "item", "latent"], required=True
    )
    recommend_all.add_argument(
        "--factors", type=int, default=5, help="for the latent method"
    )
    unseen.add_argument(
        "--cutoff", required=True, help="learn from what came before this date"
    )
    unseen.add_argument("--top", type=int, default=neighborhood.LIST_LENGTH)
    analyze.add_argument("--id-column", default="row_id")
    reduction.add_argument("--id-column", default="id")
    reduction.add_argument("-k", type=int, required=True, help="number of components")
    groups.add_argument("--group-column", default="label")
    groups.add_argument("--vector-column", default="embedding")
    refresh.add_argument(
        "--batch",
        type=int,
        required=True,
        help="higher than that of every earlier batch",
    )
    for subparser in (cluster, groups, analyze, reduction):
        subparser.add_argument(
            "--dim", type=int, help="values per row; by default the most common number"
        )
    for subparser in (recommend_user, recommend_all, refresh):
        subparser.add_argument(
            "--targets",
            default=neighborhood.TARGET_ITEMS,
            help="SQL: items to recommend",
        )
        subparser.add_argument(
            "--pool",
            default=neighborhood.NEIGHBOR_POOL,
            help="SQL: possible item neighbours",
        )
        subparser.add_argument("--neighbors", type=int, default=neighborhood.NEIGHBORS)
        subparser.add_argument("--top", type=int, default=neighborhood.LIST_LENGTH)
    train_commands = (
        (score_file, ranking.FILE_SETTINGS),
        (train, TrainingSettings()),
        (unseen, ranking.LIST_SETTINGS),
    )
    for subparser, defaults in train_commands:
        for name, value in asdict(defaults).items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(value),
                default=value,
                help=str(value),
            )
    return parser
