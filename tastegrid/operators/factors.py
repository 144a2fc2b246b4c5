"""Latent factor model and gradient step for Bayesian personalized ranking (BPR; Rendle et al., 2009).

The score of a user-item pair is the item bias plus the dot product of the user and item vectors. A triplet
``(user_id, pos_item, neg_item)`` means that the user prefers ``pos_item`` to ``neg_item``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.draws import normal_vector
from tastegrid.functions.vectors import dot, is_finite, is_valid_vector, vector_sum
from tastegrid.plans.joins import lookup_each
from tastegrid.plans.staging import Staged, stage, stage_all
from tastegrid.sources.store import Version
from tastegrid.sources.tables import SCHEMAS, require_columns

# Default hyperparameters for the model and its loss function.
NUM_FACTORS = 40
LEARNING_RATE = 0.01
REGULARIZATION = 0.01
INIT_STDDEV = 0.01
SEED = 42
LOG_EPSILON = 1e-10


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users (user_id, vec)`` and ``items (item_id, vec, bias)``. All rows are complete and finite."""

    users: Staged
    items: Staged
    factors: int

    @classmethod
    def from_tables(
        cls, users: DataFrame, items: DataFrame, num_factors: int = NUM_FACTORS
    ) -> FactorModel:
        """Build a model from factor tables, dropping the rows reported by :func:`find_invalid_model_rows`."""
        users = require_columns(users, SCHEMAS["user_factors"]).where(
            is_valid_vector("vec", num_factors)
        )
        items = require_columns(items, SCHEMAS["item_factors"]).where(
            is_valid_vector("vec", num_factors)
        )
        return cls(*stage_all(users, items.where(is_finite("bias"))), num_factors)

    @classmethod
    def from_rows(cls, rows: Staged, num_factors: int) -> FactorModel:
        """Build a model from the combined factor table returned by :meth:`rows`."""
        users = rows.where("side = 'user'").select("id AS user_id", "vec")
        return cls(
            users,
            rows.where("side = 'item'").select("id AS item_id", "vec", "bias"),
            num_factors,
        )

    @classmethod
    def load(cls, version: Version) -> FactorModel:
        users = version.read("user_factors")
        items = version.read("item_factors")
        return cls.from_tables(users, items, version.notes["factors"])

    def save(self, version: Version) -> None:
        version.notes["factors"] = self.factors
        version.write("user_factors", self.users.df)
        version.write("item_factors", self.items.df)

    def rows(self) -> DataFrame:
        return union_factor_tables(self.users.df, self.items.df)


def union_factor_tables(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union the user and item factor tables into ``(side, id, vec, bias)``. ``bias`` is null for users."""
    user_rows = users.selectExpr(
        "'user' AS side", "user_id AS id", "vec", "double(NULL) AS bias"
    )
    return user_rows.union(items.selectExpr("'item'", "item_id", "vec", "bias"))


def find_invalid_model_rows(
    users: DataFrame, items: DataFrame, num_factors: int = NUM_FACTORS
) -> DataFrame:
    """Return ``(side, id, problem)`` for each row of a stored model that fails validation."""
    problem = F.expr(
        f"""CASE WHEN vec IS NULL THEN 'no_vector' WHEN size(vec) != {num_factors} THEN 'bad_length'
                 WHEN good_vector IS NOT TRUE THEN 'bad_value'
                 WHEN side = 'item' AND good_bias IS NOT TRUE THEN 'bad_bias' END AS problem"""
    )
    checks = {
        "good_vector": is_valid_vector("vec", num_factors),
        "good_bias": is_finite("bias"),
    }
    return (
        union_factor_tables(users, items)
        .withColumns(checks)
        .select("side", "id", problem)
        .where("problem IS NOT NULL")
    )


def model_ids(positives: DataFrame) -> DataFrame:
    """Return the distinct ``(side, id)`` of users and items with a positive interaction."""
    return positives.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
    ).distinct()


def init_factors(
    ids: DataFrame, num_factors: int = NUM_FACTORS, seed: int = SEED
) -> DataFrame:
    """Add a small random ``vec``, deterministic for each seed and ``(side, id)``, and a ``bias`` of 0 for items."""
    vec = normal_vector(num_factors, INIT_STDDEV, seed, "factors", "side", "id")
    return ids.withColumns({"vec": vec, "bias": F.expr("IF(side = 'item', 0D, NULL)")})


def score_pairs(
    pairs: DataFrame, model: FactorModel, popularity: Staged | None = None
) -> DataFrame:
    """Add ``source`` and ``score`` columns to each ``(user_id, item_id)`` row.

    The source is ``model`` if both ids are in the model. Otherwise the score falls back to the item's
    ``popularity``, and then to a ``default`` of 0.
    """
    lookups = [
        model.users.select("user_id", "vec AS _p"),
        model.items.select("item_id", "vec AS _q", "bias AS _bias"),
    ]
    fallback = "NULL"
    if popularity is not None:
        lookups = [popularity.select("item_id", "score AS _popularity"), *lookups]
        fallback = "_popularity"
    joined = lookup_each(pairs, lookups, "left").withColumn(
        "_product", dot("_p", "_q", model.factors)
    )
    return joined.selectExpr(
        *pairs.columns,
        f"nvl2(_product, 'model', nvl2({fallback}, 'popularity', 'default')) AS source",
        f"coalesce(_bias + _product, {fallback}, 0) AS score",
    )


def bpr_margins(triplets: DataFrame, model: FactorModel) -> DataFrame:
    """Return the triplets the model can score, with ``margin``, its sigmoid ``probability`` and gradient ``weight``."""
    scored = _with_margin(triplets, model, "inner")
    probability = _sigmoid("margin").alias("probability")
    weight = _sigmoid("-margin").alias("weight")
    return scored.select(*triplets.columns, "margin", probability, weight)


def bpr_loss(
    triplets: DataFrame, model: FactorModel, regularization: float = REGULARIZATION
) -> DataFrame:
    """Return one row with ``n_used``, ``n_skipped`` and the mean regularized log loss over the triplets used."""
    squared_norms = {
        f"{vec}2": dot(vec, vec, model.factors) for vec in ("p", "qi", "qj")
    }
    scored = _with_margin(triplets, model, "left").withColumns(
        {**squared_norms, "s": _sigmoid("margin")}
    )
    loss_expr = f"-ln(s + {LOG_EPSILON}) + {regularization}D * (p2 + qi2 + qj2 + bi * bi + bj * bj) AS loss"
    return scored.selectExpr(loss_expr).selectExpr(
        "count(loss) AS n_used",
        "count(1) - count(loss) AS n_skipped",
        "avg(loss) AS avg_loss",
    )


def bpr_step(
    triplets: DataFrame,
    model: FactorModel,
    rate: float = LEARNING_RATE,
    regularization: float = REGULARIZATION,
) -> FactorModel:
    """Run one batch gradient step. Per-triplet gradients are computed from the pre-update parameters and summed."""
    weighted = _with_margin(triplets, model, "inner").withColumn(
        "g", _sigmoid("-margin")
    )
    # Each row adds `g * along` to one vector's gradient; `uses` counts how many times regularization applies.
    gradient_terms = weighted.selectExpr("""stack(4, 'user', user_id,  g,  qi, 1,
                    'user', user_id,  -g, qj, 0,
                    'item', pos_item, g,  p,  1,
                    'item', neg_item, -g, p,  1) AS (side, id, g, along, uses)""")
    gradients = gradient_terms.groupBy("side", "id").agg(
        vector_sum("along", model.factors, "g").alias("pull"),
        F.expr("sum(g) AS bias_pull"),
        F.expr(f"sum(uses) * {regularization}D AS decay"),
    )
    updated = (
        model.rows()
        .join(gradients, ["side", "id"], "left")
        .selectExpr(
            "side",
            "id",
            f"coalesce(zip_with(vec, pull, (x, dx) -> x + {rate}D * (dx - decay * x)), vec) AS vec",
            f"coalesce(bias + {rate}D * (bias_pull - decay * bias), bias) AS bias",
        )
    )
    return FactorModel.from_rows(stage(updated), model.factors)


def _with_margin(triplets: DataFrame, model: FactorModel, how: str) -> DataFrame:
    lookups = [
        model.users.select("user_id", "vec AS p"),
        model.items.select("item_id AS pos_item", "vec AS qi", "bias AS bi"),
        model.items.select("item_id AS neg_item", "vec AS qj", "bias AS bj"),
    ]
    joined = lookup_each(triplets, lookups, how)
    dot_products = {
        "pqi": dot("p", "qi", model.factors),
        "pqj": dot("p", "qj", model.factors),
    }
    return joined.withColumns(dot_products).selectExpr(
        "*", "(bi + pqi) - (bj + pqj) AS margin"
    )


def _sigmoid(expr: str) -> Column:
    """Return the sigmoid of a SQL expression. It stays in [0, 1] because ``exp`` overflows to infinity."""
    return F.expr(f"1 / (1 + exp(-({expr})))")
