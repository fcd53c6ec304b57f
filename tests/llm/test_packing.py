import bisect
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ontoprobe.llm import queries
from ontoprobe.llm.packing import build_sequences, pack_pieces
from ontoprobe.llm.prefix_sums import add_bracket_depths
from ontoprobe.llm.tables import resolve_tokenizer_path
from ontoprobe.llm.token_pieces import Encoder, tokenize_into_pieces
from tests.llm.support import (
    make_corpus_df,
    make_corpus_table,
    edge_case_rows,
    read_rows,
    write_tables,
)
from tests.support.compare import to_multiset

FRAGMENTS = [
    *"ab Z1.,'\n\t\r\x00\x1c\x85  　é中😀",
    "  ",
    "'s",
    "'ll",
    "...",
    " the",
    "<|endoftext|>",
]


@cache
def encoder(name=queries.BYTE_TOKENIZER):
    return Encoder.of(Tokenizer.from_file(resolve_tokenizer_path(name)))


def reference_chunks(rows, max_length):
    for doc_id, text in rows:
        ids = [*encoder().tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -max_length))):
            start = max(end - max_length, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.01 * sequential_best_fit([length for _, _, length in placements], capacity)
        + 1
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    ),
    st.sampled_from([queries.BYTE_TOKENIZER] * 4 + ["word_bpe_49k.json"]),
)
@example(
    ["End of story.\n\n<|endoftext|>Next", "a  <|endoftext|>  b \n<c"],
    queries.BYTE_TOKENIZER,
)
@example(["", "One text ends.\n\n", "Another starts."], queries.BYTE_TOKENIZER)
def test_chunked_encoding_matches_tokenizer_ids(texts, name):
    expected = [
        encoder(name).tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    ids, counts = encoder(name).encode([text.encode() for text in texts])
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert encoder(name).splits_by_pattern == (name == queries.BYTE_TOKENIZER)


def test_query_packs_every_token_as_tightly_as_sequential_best_fit(spark, sample_dir):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = reference_chunks(
        read_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert_well_packed(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )


def test_query_does_not_split_whitespace_before_special_token(spark, tmp_path):
    rows = [
        (1, "End of story.\n\n<|endoftext|>Next"),
        (2, "a \n\n\n<|endoftext|> \n\n<b>"),
    ]
    packed_df = queries.packed_sequences(
        spark, write_tables(tmp_path, documents=make_corpus_table(rows))
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_chunks(rows, 2048)
    ]
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 3000 + [60] * 40,
        [33] + [24] * 400,
        [random.Random(n).randint(1, 100) for n in range(1500)],
    ],
    ids=["many tiny", "one longer", "uniform"],
)
def test_skewed_lengths_and_duplicate_rows(spark, lengths):
    pieces = spark.createDataFrame(
        pa.table({"length": lengths, "size": [n % 7 for n in range(len(lengths))]})
    )
    rows = pack_pieces(pieces, 100).collect()
    assert to_multiset(row.item for row in rows) == to_multiset(pieces)
    assert_well_packed(
        [(row.sequence_id, row.offset, row.item.length) for row in rows], 100
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_placement_follows_best_fit_decreasing(spark, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    pieces = spark.createDataFrame(
        pa.table({"length": [60, 19, 80, 70, 20, 90]})
    ).repartition(partitions)
    expected = [
        (90, 0, 0),
        (80, 1, 0),
        (20, 1, 80),
        (70, 2, 0),
        (19, 2, 70),
        (60, 3, 0),
    ]
    assert to_multiset(
        pack_pieces(pieces, 100).select("item.length", "sequence_id", "offset")
    ) == to_multiset(expected)


def test_skewed_size_is_split_across_partitions_without_changing_depths(spark):
    rng = random.Random(0)
    step_totals = {-8: 300, -7: -9000, -6: 4000, -4: 0, -3: -200}
    brackets = [
        (floor + rng.random(), n // abs(n))
        for floor, n in step_totals.items()
        for _ in range(abs(n))
    ]
    positions, signs = zip(*sorted(brackets))
    brackets_df = spark.createDataFrame(
        pa.table({"position": positions, "step": signs})
    ).repartition(3)
    depths_df = add_bracket_depths(brackets_df, step_totals).selectExpr(
        "position", "depth", "spark_partition_id() AS task"
    )
    actual = sorted(depths_df.collect())
    assert [row.depth for row in actual] == [*accumulate(signs[:-1], initial=0)]
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 7


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [*edge_case_rows(20_000), (1, " the" * 255), (2, " the" * 256)]
    pieces = tokenize_into_pieces(
        make_corpus_df(spark, rows),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        256,
        0,
    )
    expected = list(reference_chunks(rows, 256))
    assert to_multiset(pieces.drop("text_key")) == to_multiset(expected)
    actual = [
        (doc_id, bytes(row.ids[4 * (end - length) : 4 * end]))
        for row in build_sequences(pieces, 256).collect()
        for doc_id, length, end in zip(row.doc_ids, row.lengths, np.cumsum(row.lengths))
    ]
    assert to_multiset(actual) == to_multiset(
        (piece[0], piece[4]) for piece in expected
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(spark.createDataFrame([(length,)], "length INT"), 10)


def test_empty_table(spark):
    assert queries.packed_pieces(make_corpus_df(spark, [])).collect() == []
    assert (
        build_sequences(
            spark.createDataFrame([], "doc_id LONG, length LONG, ids BINARY"), 8
        ).collect()
        == []
    )
