"""Logistic regression on categorical features, trained and scored per feature combination instead of per row."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit, struct, when

from tillsight.convergence import warn_unconverged
from tillsight.operators.relational.combining import union_by_name
from tillsight.operators.relational.lookup import lookup_join
from tillsight.sources.scratch import materialize, working_table

NUM_HASHED_FEATURES = 2**13
MAX_ITERATIONS = 100
TOLERANCE = 1e-4
L2_REG_PARAM = 1e-3


def classify(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    *,
    classes: int,
    learn_from: Column,
    score: Column,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on rows matching ``learn_from`` and return rows matching ``score`` with class ``probabilities``.

    ``label`` is a zero-based class index and is ignored outside ``learn_from``. Null and unseen
    feature values do not contribute to the prediction. Warns if the fit reaches ``max_iterations``.

    Rows with identical features are aggregated into weighted examples. Training and scoring thus
    scale with the number of feature combinations, and the predictions are joined back to the rows.
    """
    combination = struct(
        *[value.alias(name) for name, value in features.items()]
    ).alias("_combination")
    training_label = when(learn_from, label.cast("long")).alias("label")
    counts = df.groupBy(combination, training_label).agg(count("*").alias("weight"))

    hasher = FeatureHasher(
        inputCols=list(features), categoricalCols=list(features), outputCol="features"
    )
    hasher.setNumFeatures(NUM_HASHED_FEATURES)

    def hash_features(combinations: DataFrame) -> DataFrame:
        return hasher.transform(combinations.select("*", "_combination.*"))

    # Add one featureless observation per class as a prior, so no class has zero probability.
    prior = (
        df.sparkSession.range(classes, numPartitions=1)
        .toDF("label")
        .withColumn("weight", lit(1))
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=L2_REG_PARAM, maxIter=max_iterations, tol=TOLERANCE
    )
    with working_table(counts, "examples") as examples:
        model = regression.fit(
            hash_features(union_by_name([examples.filter(isnotnull("label")), prior]))
        )
        if model.summary.totalIterations >= max_iterations:
            warn_unconverged("the logistic regression", max_iterations)
        _drop_training_summary(model)

        scored = model.transform(
            hash_features(examples.select("_combination").distinct())
        )
        probabilities = vector_to_array("probability").alias("probabilities")
        predictions = materialize(
            scored.select("_combination", probabilities), "answers"
        )
    return lookup_join(
        df.filter(score).select("*", combination), predictions, ["_combination"]
    ).drop("_combination")


def _drop_training_summary(model: LogisticRegressionModel) -> None:
    """Drop the summary: it references the session, which is not serializable once ``observe`` has been used."""
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
