"""Align the tokens of two tokenizers over a corpus, to transfer labels, logits or embeddings between them.

A *group* is a run of A tokens and a run of B tokens that cover the same bytes and share no interior boundary. A *link*
is an A token and a B token whose byte spans overlap. Counting links per id pair over the whole corpus gives a mapping
between the vocabularies, against which every document can then be scored.
"""

from collections.abc import Callable, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import StructType

from ontoprobe.llm.batches import (
    lists,
    map_texts,
    materialize_from_texts,
    segment_starts,
    segment_sums,
    to_utf8_bytes,
)
from ontoprobe.llm.corpus import null_to_empty
from ontoprobe.llm.galloping import Overlaps, intersect_token_spans
from ontoprobe.llm.tokenizer_pair import TokenizerPair, TokenBatch
from ontoprobe.operators.scratch import materialize

# The distinct id pairs of a document's links, each packed into one integer with B's id in the upper 32 bits,
# and the number of links per pair.
ID_PAIRS_SCHEMA = "id_pairs ARRAY<BIGINT>, id_pair_links ARRAY<INT>"
ALIGNMENT_SCHEMA = f"a_groups ARRAY<ARRAY<INT>>, b_groups ARRAY<ARRAY<INT>>, links ARRAY<STRUCT<a: INT, b: INT>>, {ID_PAIRS_SCHEMA}"

ArrowColumns = Mapping[str, pa.Array]

_SLICE_BYTES = 1 << 20


def align_tokens(
    documents: DataFrame,
    byte_level_path: str,
    sentence_piece_path: str,
    schema: str = ALIGNMENT_SCHEMA,
    derive_columns: Callable[[ArrowColumns], ArrowColumns] = lambda alignment: {},
) -> DataFrame:
    """Return ``doc_id`` and the ``ALIGNMENT_SCHEMA`` columns for each row's full text, without a shuffle.

    ``a_groups`` and ``b_groups`` hold each group's token ids, and ``links`` the 0-based positions of overlapping
    tokens. Both tokenizers receive the text with a leading space and treat special token strings as plain text. All
    arrays are empty if the text is null, empty, or does not round-trip through both tokenizers. Document ids are passed
    through and may be null or duplicated, and duplicate rows are each aligned. Other columns are ignored regardless of
    name, and empty input gives an empty result.

    An alignment is many times larger than its text, so ``derive_columns`` can reduce each batch's Arrow columns to
    additional columns in the Python worker. Only ``doc_id`` and the columns in ``schema`` are returned.
    """
    files = [Path(path).read_bytes() for path in (byte_level_path, sentence_piece_path)]
    # Broadcast values persist across tasks in a Python worker, so this one also caches the tokenizers built there.
    broadcast = documents.sparkSession.sparkContext.broadcast({"files": files})
    names = StructType.fromDDL(schema).names

    def align_batch(texts: pa.Array) -> list[pa.Array]:
        if "pair" not in broadcast.value:
            broadcast.value["pair"] = TokenizerPair(*broadcast.value["files"])
        alignment = _build_alignment(
            *broadcast.value["pair"].encode(to_utf8_bytes(texts))
        )
        return list(map({**alignment, **derive_columns(alignment)}.__getitem__, names))

    return map_texts(
        documents.select("doc_id", null_to_empty("text").alias("text")),
        align_batch,
        schema,
        _SLICE_BYTES,
    )


def count_id_pairs(alignments: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: each linked ``id_pair`` with its ``a_id``, ``b_id`` and ``count``.

    ``is_best`` marks the most frequent pairs for each B id, including ties. Counts are partially aggregated before
    the shuffle, and the number of rows per B id is bounded by A's vocabulary size.
    """
    counts = (
        _explode_id_pairs(alignments)
        .groupBy("id_pair")
        .agg(F.sum("links").alias("count"))
    )
    unpacked = counts.selectExpr(
        "id_pair",
        "int(id_pair & 4294967295) AS a_id",
        "int(id_pair >> 32) AS b_id",
        "count",
    )
    return unpacked.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(alignments: DataFrame, max_broadcast_pairs: int = 500_000) -> DataFrame:
    """Replace each row's ``ID_PAIRS_SCHEMA`` columns with scores of how frequent its links are across the table.

    ``n_best`` counts the links whose pair is a most frequent one for its B id, and ``count_sum`` sums the corpus-wide
    counts of all links. Both are 0 for a row without links. Up to ``max_broadcast_pairs`` of the most frequent pairs
    use a broadcast join. The rest use a shuffle join, which therefore has no hot keys.
    """
    materialized = materialize_from_texts(
        alignments.withColumn("alignment_no", monotonically_increasing_id())
    )
    counts = materialize(
        count_id_pairs(materialized).select("id_pair", "count", "is_best")
    )
    is_frequent = col("count") >= _find_count_threshold(counts, max_broadcast_pairs)

    n_best = "if(is_best, links, 0L)"
    count_sum = "links * coalesce(count, 0)"
    # Give already matched rows a negative join key per alignment, since null keys would all go to one partition.
    join_key = expr("if(count IS NULL, id_pair, -1 - alignment_no) AS id_pair")
    partial_scores = (
        _explode_id_pairs(materialized, "alignment_no")
        .join(F.broadcast(counts.filter(is_frequent)), "id_pair", "left")
        .groupBy("alignment_no", join_key)
        .agg(
            *map(
                expr,
                (
                    f"sum({n_best}) AS n_best",
                    f"sum({count_sum}) AS count_sum",
                    "sum(links) AS links",
                ),
            )
        )
    )
    scores = (
        partial_scores.join(counts.filter(~is_frequent), "id_pair", "left")
        .groupBy("alignment_no")
        .agg(
            expr(f"sum(n_best + {n_best}) AS n_best"),
            expr(f"sum(count_sum + {count_sum}) AS count_sum"),
        )
    )
    scored = materialized.drop("id_pairs", "id_pair_links").join(
        scores, "alignment_no", "left"
    )
    return scored.fillna(0, ["n_best", "count_sum"]).drop("alignment_no")


def _explode_id_pairs(alignments: DataFrame, *passthrough_cols: str) -> DataFrame:
    exploded = alignments.select(
        *passthrough_cols,
        "id_pair_links",
        posexplode("id_pairs").alias("pos", "id_pair"),
    )
    return exploded.selectExpr(
        *passthrough_cols, "id_pair", "id_pair_links[pos] AS links"
    )


def _find_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have a count at or above it."""
    histogram = sorted(
        counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    )
    cumulative_pairs = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (
            1 << bits
            for (bits, _), n_pairs in zip(histogram, cumulative_pairs)
            if n_pairs > max_pairs
        ),
        1,
    )


def _build_alignment(a: TokenBatch, b: TokenBatch) -> ArrowColumns:
    group_ends, links = intersect_token_spans(a, b)

    def build_groups(tokens: TokenBatch, last_indices: np.ndarray) -> pa.Array:
        return lists(
            lists(tokens.ids, np.diff(last_indices, prepend=-1)), group_ends.counts
        )

    def to_positions(tokens: TokenBatch, batch_indices: np.ndarray) -> np.ndarray:
        return (
            batch_indices - np.repeat(segment_starts(tokens.counts), links.counts)
        ).astype(np.int32)

    link_positions = pa.StructArray.from_arrays(
        [to_positions(a, links.a), to_positions(b, links.b)], ["a", "b"]
    )
    return {
        "a_groups": build_groups(a, group_ends.a),
        "b_groups": build_groups(b, group_ends.b),
        "links": lists(link_positions, links.counts),
        **_aggregate_id_pairs(a, b, links),
    }


def _aggregate_id_pairs(a: TokenBatch, b: TokenBatch, links: Overlaps) -> ArrowColumns:
    pairs = b.ids[links.b].astype(np.int64) << 32 | a.ids[links.a]
    starts = segment_starts(links.counts)
    for doc_pairs in np.split(pairs, starts[1:]):
        doc_pairs.sort()
    is_first = np.diff(pairs, prepend=-1) != 0
    is_first[starts[links.counts > 0]] = True
    n_links = np.diff(np.flatnonzero(is_first), append=len(pairs))
    n_pairs = segment_sums(is_first, links.counts)
    return {
        "id_pairs": lists(pairs[is_first], n_pairs),
        "id_pair_links": lists(n_links.astype(np.int32), n_pairs),
    }
