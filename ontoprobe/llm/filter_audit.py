"""Audit the overlap between a pipeline's filters: what each removes in every ordering, and its Shapley value.

The filters are modeled as a cooperative game: a coalition's value is the number of documents that fail at least one
of its filters. One pass over the corpus counts the documents per combination of failures, and all metrics derive from
those counts. A step's removals are the difference between two coalition values. The Shapley value is the difference
between two potentials, following Hart and Mas-Colell, "Potential, Value, and Consistency" (Econometrica, 1989).
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from ontoprobe.llm.corpus import null_to_empty
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize

# Exact-duplicate filter: a document fails if any document in the table has the same text and a smaller id.
LATER_COPY = "later copy"

_MAX_FILTERS = 6


def flag_failed_filters(
    documents: DataFrame, filters: Mapping[str, Column | str], part: Column | str
) -> DataFrame:
    """Return ``doc_id``, ``part`` and the bitmask ``failed`` for every row, with bit n set if it fails filter n.

    A filter is ``LATER_COPY`` or a failure condition on ``text`` and ``words`` (the text split on ASCII whitespace).
    Texts are read in full. A null text or part is treated as empty, and a null condition as a pass. Rows with the same
    id are not duplicates of each other, and a null id is neither smaller nor larger than any other. Additional input
    columns may have any name.
    """
    filter_bits = {name: 1 << index for index, name in enumerate(filters)}
    conditions = {
        name: condition
        for name, condition in filters.items()
        if isinstance(condition, Column)
    }
    if any(
        condition != LATER_COPY
        for name, condition in filters.items()
        if name not in conditions
    ):
        raise ValueError("A filter must be a column or LATER_COPY.")
    failed_mask = sum(
        (
            when(condition, filter_bits[name]).otherwise(0)
            for name, condition in conditions.items()
        ),
        lit(0),
    )
    texts = documents.select(
        "doc_id", null_to_empty(part).alias("part"), null_to_empty("text").alias("text")
    )
    words = array_remove(split(regexp_replace("text", r"[\x09-\x0D]", " "), " "), "")
    digest = unhex(sha2("text", 256)).alias("digest")
    flagged = materialize(
        texts.withColumn("words", words).select(
            "doc_id", "part", failed_mask.alias("failed"), digest
        )
    )

    id_ranges = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    originals = materialize(id_ranges.filter("first_id < last_id").drop("last_id"))
    duplicate_mask = sum(
        bit for name, bit in filter_bits.items() if name not in conditions
    )
    return join_lookup(flagged, originals, "digest", "left").selectExpr(
        "doc_id",
        "part",
        f"failed + if(doc_id > first_id, {duplicate_mask}, 0) AS failed",
    )


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Column | str],
    part: Column | str,
    labels: DataFrame,
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` (concatenated names) and ``step`` (one-based), including zeros.

    Within each part, ``removed`` and ``kept`` count the documents that the step drops and retains. ``redundant`` counts
    those that fail its filter but were removed earlier, and ``unique_fails`` those that fail no other filter.
    ``shapley`` is the filter's removals summed over all orderings. ``labels`` has ``doc_id`` and boolean columns; for
    each, ``NAME_lost`` counts the removed documents labeled true in any row. Every input row is counted, including
    duplicates, following the rules of ``flag_failed_filters``. An empty table has no parts and returns no rows.
    """
    if not 1 <= len(filters) <= _MAX_FILTERS:
        raise ValueError(
            f"All orders are listed, so there must be 1 to {_MAX_FILTERS} filters."
        )
    label_columns = labels.drop("doc_id").columns
    full_mask = (1 << len(filters)) - 1
    doc_labels = labels.groupBy("doc_id").agg(
        array(lit(True), *map(bool_or, label_columns)).alias("marks")
    )
    labeled = join_lookup(
        flag_failed_filters(documents, filters, part),
        doc_labels,
        "doc_id",
        "left",
        costly_rows=True,
    )
    counts = array(
        count("*"),
        *(count_if(col("marks")[index]) for index in range(1, len(label_columns) + 1)),
    )
    coalition_values = _add_shapley_potentials(
        _compute_coalition_values(
            labeled.groupBy("part", "failed").agg(counts.alias("counts")), full_mask
        ),
        full_mask,
    )

    def marginal_contribution_sql(index: int) -> str:
        return f"worth[earlier + own][{index}] - worth[earlier][{index}]"

    return coalition_values.select(
        "*", inline(_permutation_steps(list(filters)))
    ).selectExpr(
        "part",
        "filter_order",
        "step",
        "documents - worth[earlier + own][0] AS kept",
        f"{marginal_contribution_sql(0)} AS removed",
        f"worth[own][0] - ({marginal_contribution_sql(0)}) AS redundant",
        f"worth[{full_mask}][0] - worth[{full_mask} - own][0] AS unique_fails",
        *(
            f"{marginal_contribution_sql(index)} AS `{name}_lost`"
            for index, name in enumerate(label_columns, start=1)
        ),
        f"potentials[{full_mask}] - {len(filters)} * potentials[{full_mask} - own] AS shapley",
    )


def _compute_coalition_values(failure_counts: DataFrame, full_mask: int) -> DataFrame:
    """Return each part's ``documents`` count and each coalition's ``worth``: its removals in total and per label."""
    parts = failure_counts.groupBy("part").agg(
        expr("sum(counts[0]) AS documents"),
        collect_list(struct("failed", "counts")).alias("found"),
    )
    removed_sql = "aggregate(found, 0L, (sum, each) -> sum + if((each.failed & members) != 0, each.counts[kind], 0L))"
    values_sql = f"transform(sequence(0, {full_mask}), members -> transform(found[0].counts, (_, kind) -> {removed_sql}))"
    return parts.selectExpr("part", "documents", f"{values_sql} AS worth")


def _add_shapley_potentials(df: DataFrame, full_mask: int) -> DataFrame:
    """Add the ``potentials`` of all coalitions, computing each from its subsets with one member fewer.

    The potential is P(S) = (worth(S) + the sum of P(S - i) over i in S) / |S|. It is scaled by |S|! to stay an integer.
    """
    df = df.withColumn("potential_0", lit(0).cast("long"))
    for size in range(1, full_mask.bit_count() + 1):
        new_columns = {}
        for coalition in (
            coalition
            for coalition in range(full_mask + 1)
            if coalition.bit_count() == size
        ):
            subsets = (
                coalition - (1 << index)
                for index in range(coalition.bit_length())
                if coalition >> index & 1
            )
            scaled_value = factorial(size - 1) * col("worth")[coalition][0]
            new_columns[f"potential_{coalition}"] = sum(
                (col(f"potential_{subset}") for subset in subsets), scaled_value
            )
        df = df.withColumns(new_columns)
    potential_columns = [f"potential_{coalition}" for coalition in range(full_mask + 1)]
    return df.withColumn("potentials", array(*potential_columns)).drop(
        *potential_columns
    )


def _permutation_steps(filter_names: Sequence[str]) -> Column:
    """Return every step of every ordering, with the bitmask of the ``earlier`` filters and the step's ``own`` bit."""
    steps = [
        {
            "filter_order": "".join(filter_names[index] for index in order),
            "step": step + 1,
            "earlier": sum(1 << index for index in order[:step]),
            "own": 1 << order[step],
        }
        for order in permutations(range(len(filter_names)))
        for step in range(len(filter_names))
    ]
    return from_json(
        lit(json.dumps(steps)),
        "ARRAY<STRUCT<filter_order STRING, step INT, earlier INT, own INT>>",
    )
