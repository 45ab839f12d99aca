"""Fitting small models with Spark ML."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions.measures import total
from tapledger.session import run_concurrently
from tapledger.sources.scratch import stage

# k-means converges to a local optimum, whose quality depends on the initialization.
_KMEANS_RUNS = 4


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression of the boolean ``label`` on ``features``, which are SQL expressions.

    The model is returned as a column expression, so scoring any DataFrame with the same columns needs no
    vectors and stays in generated code. Empty or single-class training data yields a constant.
    Duplicate examples are merged into one weighted row, so each training iteration reads far fewer rows.
    """
    weighted_examples = examples.groupBy(
        _feature_array(features).alias("features"), label.cast("int").alias("label")
    ).count()
    weighted_examples = stage(weighted_examples, "examples")
    count, positives = weighted_examples.agg(
        total("count"), total(F.expr("count * label"))
    ).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    training = weighted_examples.withColumn("features", array_to_vector("features"))
    # Regularization has the weight of one example: it limits overfitting on tiny samples and vanishes on large ones.
    model = LogisticRegression(
        weightCol="count", regParam=1 / count, maxIter=50, tol=1e-4
    ).fit(training)
    terms = (
        f"{weight!r}D * {_numeric_feature_sql(feature)}"
        for weight, feature in zip(model.coefficients.tolist(), features)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")


def fit_kmeans_segments(
    df: DataFrame, features: Mapping[str, str], segment_count: int
) -> Column:
    """Cluster ``df`` by k-means on its standardized ``features`` and return the segment as a column expression.

    Training uses the distinct feature vectors weighted by row count, which are usually far fewer than the rows.
    """
    feature_columns = [
        F.expr(expression).alias(name) for name, expression in features.items()
    ]
    points = stage(
        df.groupBy(*feature_columns).agg(F.count("*").alias("weight")), "feature-points"
    )
    moments = points.selectExpr(
        "count(*) AS points",
        *(
            f"try_divide(sum(weight * {name}), sum(weight)) AS {name}_mean"
            for name in features
        ),
        *(
            f"try_divide(sum(weight * {name} * {name}), sum(weight)) AS {name}_square"
            for name in features
        ),
    ).first()
    if moments["points"] < 2:
        return F.lit(0)

    def standardize(name: str, expression: str) -> str:
        mean = moments[f"{name}_mean"]
        variance = moments[f"{name}_square"] - mean**2
        return (
            f"(({expression}) - {mean!r}D) / sqrt({variance!r}D)"
            if variance > 1e-12
            else "0"
        )

    training = points.withColumn(
        "features",
        array_to_vector(_feature_array([standardize(name, name) for name in features])),
    )
    estimators = (
        KMeans(k=segment_count, weightCol="weight", seed=seed, tol=1e-2)
        for seed in range(_KMEANS_RUNS)
    )
    models = run_concurrently(
        df.sparkSession, *(partial(estimator.fit, training) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    scaled_features = [
        standardize(name, expression) for name, expression in features.items()
    ]
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - {coordinate!r}D, 2)"
            for feature, coordinate in zip(scaled_features, center.tolist())
        )
        for center in best_model.clusterCenters()
    )
    return F.expr(
        f"CAST(array_position(array({distances}), array_min(array({distances}))) - 1 AS int)"
    )


def _numeric_feature_sql(feature: str) -> str:
    return f"coalesce(CAST({feature} AS double), 0)"


def _feature_array(features: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(_numeric_feature_sql, features))})")
