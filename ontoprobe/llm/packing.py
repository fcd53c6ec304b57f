"""Pack pieces into as few training sequences as possible using bulk-synchronous best-fit bin packing.

Each pass range-partitions and sorts the pending pieces together with the gaps (free space) of the open
sequences, by descending size. Treating gaps as opening brackets and pieces as closing brackets, bracket matching
pairs every piece with the smallest gap that fits it and is not taken by a longer piece. Bracket depth is a
prefix sum, and matching brackets are adjacent at the same depth, so no single task has to see all rows. Pieces
competing for gaps of the same size are assigned by rank. The longest unmatched pieces open new sequences, the
gaps are updated, and the next pass starts. The number of passes depends on the capacity, not the piece count.

Each pass is planned from a size histogram, which has at most two rows per token of capacity. It determines the
range boundaries and the number of sequences to open.
"""

import math
from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ontoprobe.llm.batches import materialize_from_texts
from ontoprobe.llm.prefix_sums import add_bracket_depths
from ontoprobe.operators.scratch import materialize

# Pieces down to this fraction of the longest open sequences in the same pass. Higher packs tighter but adds passes.
_NEW_SEQUENCE_RATIO = 0.7
_POSITION_SCALE = 1 << 32


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``. Return each row as ``item`` with its ``sequence_id`` and ``offset``.

    Sequences are numbered from 0, filled contiguously and hold at most ``capacity`` tokens. Rows go through every
    pass, so they should be narrow. Ties in length are broken by row content, so the result is independent of the
    input partitioning. Duplicate rows are each placed. A length outside 1 to ``capacity`` raises an error.
    """
    size = when(col("length").between(1, capacity), col("length")).otherwise(
        raise_error(f"Every length must be from 1 to {capacity}.")
    )
    pending_df = materialize_from_texts(
        pieces.select(size.cast("long").alias("size"), struct("*").alias("item"))
    )
    state_df = pending_df.selectExpr(
        "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    )
    length_counts, gap_counts = _compute_histograms(state_df)
    pass_dfs, num_sequences = [], 0
    while length_counts:
        # A gap gets one slot for each time the longest piece fits in it, so it fills in few passes. The slot limit
        # starts low and doubles each pass; otherwise one tiny piece would explode every gap into hundreds of rows.
        allocation = _GapAllocation(
            min(length_counts),
            max(length_counts),
            most=min(2 << len(pass_dfs), capacity),
        )
        unmatched_counts, max_gap = _estimate_unmatched(
            length_counts, gap_counts, allocation
        )
        new_sequence_id, num_opened, has_pending = _open_sequences(
            unmatched_counts, max_gap, capacity, first_id=num_sequences
        )
        matched_df = _match_pieces_to_gaps(
            state_df.filter("offset IS NULL"), length_counts, gap_counts, allocation
        )
        state_df = materialize(
            _assign_offsets(
                matched_df.withColumn(
                    "sequence_id", coalesce("sequence_id", new_sequence_id)
                ),
                capacity,
            )
        )
        pass_dfs.append(state_df)
        num_sequences += num_opened
        length_counts, gap_counts = (
            _compute_histograms(state_df) if has_pending else ({}, {})
        )
    placed_df = reduce(DataFrame.unionByName, pass_dfs or [state_df]).filter(
        "offset IS NOT NULL"
    )
    return placed_df.select("item", "sequence_id", "offset")


def build_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces`` into one row per sequence.

    The result has ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``. Every input row, including duplicates, is
    placed exactly once, and null ids are preserved. Placement among pieces of equal length is unspecified. Other
    columns are ignored, and an empty input produces no sequences.
    """
    indexed_df = pieces.select(
        "doc_id", "length", "ids", monotonically_increasing_id().alias("row")
    )
    materialized_df = materialize_from_texts(indexed_df)
    placements_df = pack_pieces(
        materialized_df.select("row", "length"), capacity
    ).select("item.row", "sequence_id", "offset")
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        materialized_df.join(placements_df, "row")
        .groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


class _GapAllocation(NamedTuple):
    """Limits how many pieces a gap can accept in one pass (its slots), based on the pending piece lengths."""

    shortest: int
    longest: int
    most: int

    def seats(self, gap_size: int) -> int:
        return (
            min(max(gap_size // self.longest, 1), self.most)
            if gap_size >= self.shortest
            else 0
        )

    def offer(self, df: DataFrame) -> DataFrame:
        """Explode gaps into one row per slot (``seat``). Pieces keep one row; gaps too small for any are dropped."""
        num_slots_sql = f"least(greatest(size DIV {self.longest}, 1), {self.most})"
        return df.filter(f"size >= {self.shortest}").selectExpr(
            "*", f"explode(sequence(1, {num_slots_sql})) AS seat"
        )


def _compute_histograms(state_df: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Return the counts of pending pieces by length and of gaps by size."""
    rows = (
        state_df.filter("offset IS NULL")
        .groupBy("size", isnull("sequence_id"))
        .count()
        .collect()
    )
    length_counts = {size: count for size, is_piece, count in rows if is_piece}
    return length_counts, {
        size: count for size, is_piece, count in rows if not is_piece
    }


def _match_pieces_to_gaps(
    df: DataFrame,
    length_counts: dict[int, int],
    gap_counts: dict[int, int],
    allocation: _GapAllocation,
) -> DataFrame:
    """Match pieces (rows with an ``item``) to gaps (rows with a ``sequence_id``).

    Matched pieces get the gap's ``sequence_id`` and its size as ``room``. Unmatched pieces get a zero-based
    ``rank`` by descending length. Each gap keeps one row.
    """
    is_piece = col("sequence_id").isNull()
    # Salt the position so that a frequent size is spread over many range partitions.
    salt = pmod(xxhash64("sequence_id", "item"), lit(_POSITION_SCALE)) / _POSITION_SCALE
    position = is_piece.cast("int") - 2 * col("size") + salt
    step = when(is_piece, -1).otherwise(1)
    events_df = allocation.offer(df).withColumns({"position": position, "step": step})
    step_totals = {
        -2 * gap_size: count * allocation.seats(gap_size)
        for gap_size, count in gap_counts.items()
    }
    step_totals |= {1 - 2 * length: -count for length, count in length_counts.items()}
    depths_df = add_bracket_depths(
        events_df, step_totals, "sequence_id", "seat", "item"
    )

    # Within a level, slots and pieces alternate, with at most one slot and one piece of each size.
    levels_df = depths_df.withColumn("level", expr("depth + greatest(step, 0)"))
    current_row = struct("sequence_id", "size")
    gap = when(
        is_piece, lag(current_row).over(Window.partitionBy("level").orderBy("position"))
    ).otherwise(current_row)
    matched_df = levels_df.withColumn("gap", gap).filter("seat = 1")
    return matched_df.selectExpr(
        "size", "item", "gap.sequence_id", "gap.size AS room", "-level AS rank"
    )


def _assign_offsets(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign an ``offset`` to each piece that has a ``sequence_id``, and compute the remaining gaps.

    Returns placed pieces, pending pieces (null ``sequence_id`` and ``offset``) and gaps (null ``item`` and ``offset``).
    """
    # Give each pending piece its own window partition; otherwise the null key would send them all to one task.
    window_sql = (
        "PARTITION BY coalesce(sequence_id, -1 - rank) ORDER BY size DESC, item"
    )
    used_sql = (
        f"sum(if(item IS NULL, 0, size)) OVER ({window_sql} ROWS UNBOUNDED PRECEDING)"
    )
    free_space_df = matched_df.selectExpr(
        "*",
        f"coalesce(room, {capacity}) - {used_sql} AS free",
        f"lead(size) OVER ({window_sql}) IS NULL AS is_last",
    )
    piece_sql = f"struct(size, item, sequence_id, if(sequence_id IS NULL, NULL, {capacity} - free - size) AS offset)"
    gap_sql = "struct(if(is_last, free, 0) AS size, NULL AS item, sequence_id, bigint(NULL) AS offset)"
    state_df = free_space_df.selectExpr(
        f"inline(array(if(item IS NULL, NULL, {piece_sql}), if(sequence_id IS NULL, NULL, {gap_sql})))"
    )
    return state_df.filter("size > 0")


def _estimate_unmatched(
    length_counts: dict[int, int],
    gap_counts: dict[int, int],
    allocation: _GapAllocation,
) -> tuple[dict[int, int], int]:
    """Return the counts of pieces that will get no slot, by length, and an upper bound on the gaps left for them.

    Unused slots are excluded from the bound because they are too small for every unmatched piece.
    """
    unmatched_counts = {}
    max_gap = 0
    available_gaps = []
    for size in sorted({*length_counts, *gap_counts}, reverse=True):
        if size in gap_counts:
            available_gaps.append((size, gap_counts[size] * allocation.seats(size)))
        remaining = length_counts.get(size, 0)
        while remaining > 0 and available_gaps:
            gap_size, num_slots = available_gaps.pop()
            max_gap = max(max_gap, gap_size - size * allocation.seats(gap_size))
            if num_slots > remaining:
                available_gaps.append((gap_size, num_slots - remaining))
            remaining -= num_slots
        if remaining > 0:
            unmatched_counts[size] = remaining
    return unmatched_counts, max_gap


def _open_sequences(
    length_counts: dict[int, int], max_gap: int, capacity: int, first_id: int
) -> tuple[Column, int, bool]:
    """Assign the longest unmatched pieces to new sequences by ``rank``, as many to each as are guaranteed to fit.

    Returns their ``sequence_id`` expression, the number of new sequences, and whether any pieces are still pending.
    """
    max_length = max(length_counts, default=capacity)
    length_cutoff = max(
        max_gap,
        min(
            capacity // (capacity // max_length + 1),
            int(max_length * _NEW_SEQUENCE_RATIO),
        ),
    )
    counts_by_fit = Counter()
    for length, count in length_counts.items():
        counts_by_fit[capacity // length] += count * (length > length_cutoff)

    sequence_id = when(lit(False), lit(0).cast("long"))
    num_ranked = 0
    num_assigned = 0
    num_opened = 0
    for per_sequence, count in sorted(counts_by_fit.items()):
        num_ranked += count
        if num_ranked > num_assigned:
            id_sql = (
                f"{first_id + num_opened} + (rank - {num_assigned}) DIV {per_sequence}"
            )
            num_new = math.ceil((num_ranked - num_assigned) / per_sequence)
            num_assigned = num_assigned + num_new * per_sequence
            num_opened = num_opened + num_new
            sequence_id = sequence_id.when(col("rank") < num_assigned, expr(id_sql))
    return sequence_id, num_opened, num_assigned < sum(length_counts.values())
