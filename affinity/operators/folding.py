"""Fold new users and businesses into a factor model without retraining it (Sarwar et al., 2002).

Each new entity's factors come from one alternating least squares (ALS) half-step against the saved factors of the
businesses it rated or the users who rated it. The normal equations are plain sums, so any number of ratings can be
aggregated map-side, leaving one small linear system to solve per entity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from affinity.functions.expressions import explode_by_kind, named
from affinity.operators.factors import FactorModel
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store


def fold_in(model: FactorModel, matrix: Table, reg: float = 0.1) -> DataFrame:
    """Return ``(kind, id, status, rating_count, factors)`` for each entity in the model or ``ratings.rating_matrix``.

    Existing entities are unchanged and have status ``kept``. A new entity with ``n`` ratings whose counterpart is in
    the model is ``added``, with the factors (possibly negative) that minimize squared error plus ``reg * n`` times
    their squared L2 norm. A new entity with no such ratings is ``waiting`` and has null factors.
    """
    rank = model.table.stats["rank"]
    saved_factors = model.table
    entity_ratings = matrix.df.selectExpr(
        *explode_by_kind("user_id", "business_id", "stars")
    )
    new_ratings = skew_join(
        entity_ratings, saved_factors.select("kind", "id"), ["kind", "id"], "left_anti"
    )
    new_ratings = store(
        new_ratings.selectExpr(
            "kind", "id", "IF(kind = 'user', business_id, user_id) AS other", "stars"
        )
    )
    counterpart_factors = saved_factors.select(
        "IF(kind = 'user', 'business', 'user') AS kind", "id AS other", "factors"
    )

    def build_sum_product_sql(*terms: str) -> str:
        return f"nvl(sum({' * '.join(f'double({term})' for term in terms)}), 0)"

    factors = [f"factors[{i}]" for i in range(rank)]
    products = ", ".join(
        build_sum_product_sql(*sorted((first, second)))
        for first in factors
        for second in (*factors, "stars")
    )
    normal_equations = (
        skew_join(new_ratings.df, counterpart_factors, ["kind", "other"], "left")
        .groupBy("kind", "id")
        .agg(*named(rating_count="count(factors)", products=f"array({products})"))
    )

    @arrow_udf("array<float>")
    def solve(sums: pa.Array, counts: pa.Array) -> pa.Array:
        augmented = sums.flatten().to_numpy().reshape(-1, rank, rank + 1)
        ridge = reg * np.maximum(counts.to_numpy(), 1)[:, None, None] * np.eye(rank)
        solutions = np.linalg.solve(
            augmented[:, :, :rank] + ridge, augmented[:, :, rank:]
        ).astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * rank, solutions.ravel()
        )

    is_added = col("rating_count") > 0
    status = when(is_added, "added").otherwise("waiting")
    new_factors = when(is_added, solve("products", "rating_count"))
    existing_df = saved_factors.df.selectExpr(
        "kind", "id", "'kept' AS status", "rating_count", "factors"
    )
    return existing_df.union(
        normal_equations.select("kind", "id", status, "rating_count", new_factors)
    )
