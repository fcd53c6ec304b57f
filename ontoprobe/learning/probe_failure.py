"""Predict probe failures from the history of each probe and of the other probes for the same IRI."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lag, lit, zeroifnull

from ontoprobe.analytics.history import PROBE_KEY, get_run_results
from ontoprobe.operators.scratch import materialize
from ontoprobe.vocabulary import ACCEPT_HEADERS


def predict_last_run(log: DataFrame) -> DataFrame:
    """Return the actual outcome (``failed``) and predicted ``failure_probability`` for each result of the last run.

    To avoid leakage, both the features and the training data use only earlier runs.
    """
    examples = materialize(_add_features(get_run_results(log, "http_status")))
    last_run = examples.agg(F.max("run_no")).first()[0]
    vectorized = examples.withColumn("features", array_to_vector("features"))
    train_df = vectorized.filter(col("run_no") < last_run).withColumn(
        "label", col("failed").cast("double")
    )
    test_df = vectorized.filter(col("run_no") == last_run)
    if train_df.isEmpty():
        return test_df.select(
            *PROBE_KEY, "failed", lit(0.5).alias("failure_probability")
        )

    model = LogisticRegression(family="binomial", regParam=1e-3, maxIter=20).fit(
        train_df
    )
    # Round off floating-point noise, which depends on task completion order.
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(test_df).select(
        *PROBE_KEY, "failed", probability.alias("failure_probability")
    )


def _add_features(results: DataFrame) -> DataFrame:
    probe_window = Window.partitionBy(*PROBE_KEY).orderBy("run_no")
    failed = expr("double(NOT parsed_successfully)")
    client_error = expr("double(startswith(http_status, '4') AND http_status != '429')")
    iri_history_window = (
        Window.partitionBy("iri")
        .orderBy("run_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    historical_rates = [
        lag(failed).over(probe_window),
        lag(client_error).over(probe_window),
        avg(failed).over(probe_window.rowsBetween(-3, -1)),
        avg(failed).over(probe_window.rowsBetween(Window.unboundedPreceding, -1)),
        avg(failed).over(iri_history_window),
    ]
    # Centre the rates on zero so that missing history is imputed as a neutral value.
    features = [zeroifnull(rate - 0.5) for rate in historical_rates]
    features += [
        (col("accept_header") == accept).cast("double") for accept in ACCEPT_HEADERS
    ]
    return results.select(
        "run_no",
        *PROBE_KEY,
        expr("NOT parsed_successfully AS failed"),
        array(*features).alias("features")
    )
