"""Tests for the factor model: holdout accuracy, persistence and exact recommendations."""

import numpy as np
import pytest
from affinity.operators.recommending import recommend_from_factors
from affinity.plans.limits import BROADCAST_ROWS
from affinity.queries import inputs
from affinity.queries import ratings as queries
from affinity.sources.tables import read_table


@pytest.fixture(scope="module")
def matrix(spark, data_root):
    return inputs.training_matrix(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "test_pairs")


def test_grid_search_selects_one_best_trial_that_beats_mean_baseline(spark, data_root):
    trials = sorted(
        queries.factor_model_tuning(spark, f"{data_root}/sf0.01").collect(),
        key=lambda trial: trial.rmse,
    )
    assert sorted(trial[:2] for trial in trials) == [
        (5, 0.1),
        (5, 0.3),
        (10, 0.1),
        (10, 0.3),
    ]
    assert [trial.is_best for trial in trials] == [True, False, False, False]
    assert len({trial.test_rows for trial in trials}) == 1
    assert trials[0].rmse < trials[0].baseline_rmse


def dense_ratings(spark):
    id_exprs = (
        "concat('u', id % 31) AS user_id",
        "concat('b', id DIV 31) AS business_id",
    )
    return spark.range(31 * 24).selectExpr(
        *id_exprs, "double(1 + pmod(hash(id), 5)) AS stars"
    )
