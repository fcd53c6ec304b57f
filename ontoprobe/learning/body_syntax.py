"""Classify the syntax of a response from its body, to detect RDF served with the wrong content type."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    when,
)

from ontoprobe.functions.columns import null_string, translate
from ontoprobe.functions.media import media_type, served_syntax
from ontoprobe.operators.inspection import is_success
from ontoprobe.operators.scratch import materialize

# Related syntaxes share a label because they often cannot be distinguished by the body alone.
_MERGED_LABELS = {"n3": "turtle", "nquads": "nt"}
# Bodies whose SHA-256 starts with one of these digits are held out from training.
HOLDOUT_HASH_DIGITS = "012"


def predict_body_syntax(exchanges: DataFrame) -> DataFrame:
    """Classify every successful, non-empty response with a naive Bayes model trained on the served content types.

    Splitting by body hash prevents duplicate bodies from leaking between the training and holdout sets.
    """
    syntax = served_syntax("content_type")
    served_label = coalesce(
        translate(syntax, _MERGED_LABELS),
        syntax,
        when(media_type("content_type") == "text/html", "html"),
    )
    examples = materialize(
        exchanges.filter(is_success() & (length("body") > 0))
        .select(
            "exchange_id",
            served_label.alias("served_label"),
            substring(sha2("body", 256), 1, 1)
            .isin(*HOLDOUT_HASH_DIGITS)
            .alias("held_out"),
            _token_shapes(col("body")).alias("shapes"),
        )
        .distinct()
    )
    train_df = examples.filter("served_label IS NOT NULL AND NOT held_out")
    labels = sorted(
        row.served_label for row in train_df.select("served_label").distinct().collect()
    )
    passthrough_cols = ("exchange_id", "served_label", "held_out")
    if not labels:
        return examples.select(
            *passthrough_cols,
            null_string().alias("predicted_label"),
            lit(None).cast("double").alias("confidence"),
        )

    label_array = lit(labels)
    stages = [
        HashingTF(
            inputCol="shapes", outputCol="features", numFeatures=1 << 12, binary=True
        ),
        NaiveBayes(smoothing=0.1),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn(
            "label", array_position(label_array, col("served_label")) - 1
        )
    )
    return model.transform(examples).select(
        *passthrough_cols,
        get(label_array, col("prediction").cast("int")).alias("predicted_label"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _token_shapes(body: Column) -> Column:
    """Return the distinct tokens of the whole body with words masked, e.g. ``w:w``, ``<w://w>`` or ``"@w":``."""
    # Strip NUL bytes so that UTF-16 markup tokenizes like ASCII.
    text = replace(make_valid_utf8(body.cast("string")), lit("\0"))
    return array_distinct(
        split(
            regexp_replace(text, r"[^\s\p{Punct}](?:[^\s\p{Punct}]++|[_./#%-])*+", "w"),
            r"\s++",
        )
    )
