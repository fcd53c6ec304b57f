"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

Word lists cover one language and go out of date, so a further lexicon is learned from the labelled texts. A text
would look more toxic under a lexicon that it has helped to make than any new text does. So the examples are dealt
into folds, and both the features that the trees learn from and the margins that are calibrated come from the
other folds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
    when,
)

from ontoprobe.llm.batches import map_texts, materialize_from_texts, slice_text_batches
from ontoprobe.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from ontoprobe.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    exclude_documents,
)
from ontoprobe.llm.quality import fit_isotonic_curve
from ontoprobe.llm.toxicity_features import (
    FEATURES,
    MONOTONIC_FEATURES,
    Lexicon,
    extract_lexicon_terms,
    extract_toxicity_features,
)
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize

NUM_FOLDS = 5
MAX_EXAMPLES, MAX_TERMS = 50_000, 20_000

# A learned term has at least this many uses in toxic examples, and at least these log-odds against the clean ones.
_LEAST_USES, _LEAST_WEIGHT = 2, 2.0
_TERMS_PER_TEXT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The rising curve through ``knots`` and ``probabilities`` calibrates the margins of the ``trees``."""

    lexicon: Lexicon
    trees: BoostedTrees
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """``doc_id``, ``text_key`` and ``score``, the probability of being toxic, for every row, without a shuffle.

        A score depends on the whole text alone, so equal texts tie. A null text is scored as an empty one, whose
        features are all 0. Ids may be null, and a repeated row is scored each time. Other columns are ignored, whatever
        their names, and an empty table gives an empty result.
        """

        def scores(texts: pa.Array) -> list[np.ndarray]:
            margins = self.trees.margins(extract_toxicity_features(texts, self.lexicon))
            return [np.interp(margins, self.knots, self.probabilities).round(9)]

        return map_texts(_valid_utf8_texts(documents), scores, "score DOUBLE")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """The rows, with all their columns, that score below ``threshold``. Repeated rows stay or go together."""
        rejected = self.score(documents).filter(col("score") >= threshold)
        return exclude_documents(
            documents, materialize_from_texts(rejected.select(*DOCUMENT_KEY))
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn from the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1), or from ``max_examples`` of them.

    Each distinct text is one example, with the mean of its labels, and their hashes pick the sample. Null labels and
    null ids teach nothing. The lexicon has at most ``max_terms``. If all labels agree, every score is that label,
    and without any it is 0.
    """
    examples = _sample_examples(documents, labels, max_examples)
    lexicons = learn_lexicons(examples, max_terms)
    fold, label, values = _out_of_fold_features(examples, lexicons)
    is_rising = np.isin(FEATURES, MONOTONIC_FEATURES)
    margins = np.zeros(len(label))
    for is_held in (fold == number for number in range(NUM_FOLDS)):
        margins[is_held] = fit_boosted_trees(
            values[~is_held], label[~is_held], is_rising
        ).margins(values[is_held])
    knots, knot_of = np.unique(margins.round(2), return_inverse=True)
    counts = list(zip(knots, np.bincount(knot_of), np.bincount(knot_of, label))) or [
        (0, 1, 0)
    ]
    return ToxicityModel(
        lexicons[NUM_FOLDS],
        fit_boosted_trees(values, label, is_rising),
        *fit_isotonic_curve(counts),
    )


def learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """From stored ``text_key, fold, label, text``: for each fold a lexicon made without it, and last one from all.

    Each toxic example names only its few most telling terms. Its other words are explained away, so a family of near
    copies cannot bring in all that it happens to say.
    """
    cells = [
        expr(f"(label > 0.5) = {kind} AND fold = {fold}")
        for kind in (True, False)
        for fold in range(NUM_FOLDS)
    ]
    tallies = array(*map(count_if, cells)).alias("tallies")
    totals = lit(examples.select(tallies).first()[0])
    listed = materialize_from_texts(
        map_texts(
            examples,
            lambda texts: [extract_lexicon_terms(texts)],
            "terms ARRAY<STRING>",
        )
    )
    uses = listed.select("text_key", "fold", "label", explode("terms").alias("term"))

    def outside(counts: Column, first: int) -> Column:
        return sum(
            when(col("left_out") != fold, counts[first + fold]).otherwise(0)
            for fold in range(NUM_FOLDS)
        )

    toxic, clean, all_toxic, all_clean = (
        outside(of, at) for of in (col("tallies"), totals) for at in (0, NUM_FOLDS)
    )
    weight = log(toxic / (all_toxic + 1)) - log((clean + 1) / (all_clean + 1))
    candidates = materialize(
        uses.groupBy("term")
        .agg(tallies)
        .withColumn("left_out", explode(lit(list(range(NUM_FOLDS + 1)))))
        .filter((toxic >= _LEAST_USES) & (weight >= _LEAST_WEIGHT))
        .select(
            "term",
            "left_out",
            weight.alias("weight"),
            (toxic * weight).alias("evidence"),
        )
    )

    def best(rows: DataFrame, count: int, *group: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group).orderBy(desc("evidence"), "term")
        )
        return (
            rows.withColumn("rank", rank)
            .filter(col("rank") <= count)
            .select(*candidates.columns)
        )

    offered = (
        join_lookup(uses.filter("label > 0.5"), candidates, "term")
        .filter("fold != left_out")
        .distinct()
    )
    named = best(
        best(offered, _TERMS_PER_TEXT, "left_out", "text_key").distinct(),
        max_terms,
        "left_out",
    )
    entries = sort_array(collect_list(struct("term", "weight")))
    found = {
        fold: rest
        for fold, *rest in named.groupBy("left_out")
        .agg(entries["term"], entries["weight"])
        .collect()
    }
    return [Lexicon(*found.get(fold, ())) for fold in range(NUM_FOLDS + 1)]


def _valid_utf8_texts(documents: DataFrame) -> DataFrame:
    return select_keyed_texts(documents).withColumn("text", make_valid_utf8("text"))


def _sample_examples(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """The sample is chosen among hashes, so no text beyond it is shuffled."""
    given = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("toxic").alias("label"))
    )
    labelled = (
        select_keyed_texts(documents)
        .drop("text")
        .join(given, "doc_id")
        .groupBy("text_key")
    )
    labelled = materialize(
        labelled.agg(F.min("doc_id").alias("doc_id"), avg("label").alias("label"))
    )
    # Hashes are spread evenly, so the lowest lie well within this bound, and all others can go before the sort.
    bound = 2.0**64 * (2 * (most + 100) / max(labelled.count(), 1) - 0.5)
    chosen = materialize(
        labelled.filter(col("text_key") < bound).orderBy("text_key").limit(most)
    )
    texts = (
        _valid_utf8_texts(documents)
        .join(broadcast_if_small(chosen), DOCUMENT_KEY)
        .distinct()
    )
    return materialize(
        texts.selectExpr(
            "text_key", f"int(pmod(text_key, {NUM_FOLDS})) AS fold", "label", "text"
        )
    )


def _out_of_fold_features(
    examples: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, ...]:
    """The fold, label and features of every example, in an order that does not depend on the partitions."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for fold in np.unique(batch["fold"]):
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                values = extract_toxicity_features(rows["text"], lexicons[fold]).T
                yield pa.record_batch(
                    [*rows.columns[:3], *values],
                    names=[*rows.column_names[:3], *FEATURES],
                )

    schema = ", ".join(
        [
            "text_key BIGINT, fold INT, label DOUBLE",
            *(f"{name} DOUBLE" for name in FEATURES),
        ]
    )
    _, fold, label, *values = map(
        np.asarray, examples.mapInArrow(describe, schema).toArrow().sort_by("text_key")
    )
    return fold, label, np.column_stack(values)
