"""Rating matrix, prediction, recommendation and model evaluation queries."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import evaluation, neighbours, ratings, recommending
from affinity.operators.dictionary import Dictionaries
from affinity.operators.factors import FactorModel, factor_model
from affinity.plans.workspace import new_path
from affinity.queries import inputs
from affinity.sources.tables import read_table

_ID_COLUMNS = ("user_id", "business_id")


def _read_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.union_ratings(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "test_pairs"),
    )


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to each user and business in the training and test data."""
    return (
        Dictionaries.of(_read_train_and_test(spark, data_dir))
        .entries()
        .drop("row_count")
    )


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the IDs in the training and test data, and save the dictionaries for decoding."""
    ratings_df = _read_train_and_test(spark, data_dir)
    dictionaries = Dictionaries.of(ratings_df)
    dictionaries.save(new_path(spark, "ids"))
    return dictionaries.encode(ratings_df).select(
        "source", "user_idx", "business_idx", "stars"
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ratings as a sparse vector."""
    return ratings.rating_profiles(inputs.valid_ratings(spark, data_dir), "user")


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating for each user and each business."""
    return ratings.mean_ratings(
        ratings.deduplicate_ratings(inputs.valid_ratings(spark, data_dir))
    )


def rating_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's deviation from the user mean, business mean and leave-one-out user mean."""
    centered = ratings.center_ratings(
        inputs.training_matrix(spark, data_dir), "business", "user"
    )
    return centered.selectExpr(
        *_ID_COLUMNS,
        "stars",
        "user_deviation",
        "business_deviation",
        "user_leave_one_out AS leave_one_out_deviation"
    )


def fallback_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-mean and business-mean baseline predictions for each test pair."""
    test_pairs = read_table(spark, data_dir, "test_pairs").select(*_ID_COLUMNS)
    predictions = ratings.mean_predictions(
        inputs.valid_ratings(spark, data_dir), test_pairs
    )
    return predictions.select(
        *_ID_COLUMNS,
        "user_known",
        "user_prediction",
        "business_known",
        "business_prediction"
    )


def user_similarity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating similarity for user pairs with at least three co-rated businesses."""
    weights = ratings.similarity_weights(
        inputs.training_matrix(spark, data_dir), "user", min_shared=3
    )
    return weights.toDF("user_id_1", "user_id_2", "co_rated", "weight")


def item_similarity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating similarity for business pairs with at least one co-rater."""
    weights = ratings.similarity_weights(
        inputs.training_matrix(spark, data_dir), "business"
    )
    return weights.toDF("business_id_1", "business_id_2", "co_raters", "weight")


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten nearest neighbours by rating similarity, requiring at least three co-raters."""
    nearest = ratings.nearest_neighbours(
        inputs.training_matrix(spark, data_dir), "business"
    )
    return nearest.selectExpr(
        "id AS business_id", "position", "neighbour_id", "weight", "shared AS co_raters"
    )


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five businesses per user from the nearest neighbours of the businesses they rated."""
    matrix = inputs.training_matrix(spark, data_dir)
    return recommending.recommend_from_neighbours(
        matrix, ratings.nearest_neighbours(matrix, "business")
    )


def jaccard_neighbour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair from the user's ratings of businesses with Jaccard-similar rater sets."""
    model = neighbours.jaccard_based(inputs.training_matrix(spark, data_dir))
    return model.predict(read_table(spark, data_dir, "test_pairs")).select(
        *_ID_COLUMNS, "neighbours", "prediction"
    )


def item_based_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the item-based predictor's test error for neighbour-based predictions and for each fallback."""
    model = neighbours.item_based(inputs.training_matrix(spark, data_dir))
    return evaluation.errors_by_basis(
        model.predict(read_table(spark, data_dir, "test_pairs"))
    )


def user_based_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user-based predictor's test error for neighbour-based predictions and for each fallback."""
    model = neighbours.user_based(inputs.training_matrix(spark, data_dir))
    return evaluation.errors_by_basis(
        model.predict(read_table(spark, data_dir, "test_pairs"))
    )


def factor_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a rank-5 factor model, then reload it and return the user and business factors."""
    model_path = new_path(spark, "model")
    factor_model(inputs.training_matrix(spark, data_dir)).save(model_path)
    return FactorModel.load(spark, model_path).table.df


def factor_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a factor model, then return each user's ten highest-scoring unrated businesses."""
    matrix = inputs.training_matrix(spark, data_dir)
    model = factor_model(matrix)
    model.save(new_path(spark, "model"))
    return recommending.recommend_from_factors(matrix, model)


def factor_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two ranks and two regularization values, reporting held-out error and flagging the best."""
    test_pairs = read_table(spark, data_dir, "test_pairs")
    return evaluation.tune_factor_model(
        inputs.training_matrix(spark, data_dir),
        test_pairs,
        ranks=(5, 10),
        regs=(0.1, 0.3),
    )


def predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the factor, user-based and item-based predictors on the same test pairs."""
    test_pairs = read_table(spark, data_dir, "test_pairs")
    return evaluation.compare_predictors(
        inputs.training_matrix(spark, data_dir), test_pairs
    )
