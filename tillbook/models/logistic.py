"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model of the boolean `label_col` on `features` and return its predicted probability expression.

    The expression works on any DataFrame with the same input columns. If either class is missing from
    `examples`, fitting is skipped and the smoothed base rate is returned.
    """
    inputs = [feature.cast("double") for feature in features]
    vector = array_to_vector(array(*inputs))
    label = col(label_col).cast("int")
    training_df = examples.select(
        vector.alias("features"), label.alias("label")
    ).persist()
    try:
        row_count, positive_count = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, row_count):
            return lit((positive_count + 0.5) / (row_count + 1))
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_df)
    finally:
        training_df.unpersist()
    terms = (
        feature * float(weight)
        for feature, weight in zip(inputs, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
