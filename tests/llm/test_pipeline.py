"""Pipeline tests on a synthetic corpus seeded with low-quality text, duplicates and a leaked benchmark passage."""

import pyarrow as pa

import corpus_pipeline
from ontoprobe.operators.scratch import materialize
from tests.llm.support import (
    make_corpus_table,
    edge_case_rows,
    random_text,
    write_tables,
)
from tests.support.compare import to_multiset


def write_data_dir(data_dir, rows, labels, benchmark_rows):
    doc_ids = pa.array(list(labels), pa.int64())
    quality_labels = pa.array(list(labels.values()), pa.int32())
    return write_tables(
        data_dir,
        documents=make_corpus_table(rows),
        labels=pa.table({"doc_id": doc_ids, "quality": quality_labels}),
        benchmark=make_corpus_table(benchmark_rows, "item_id"),
    )


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    passage = random_text(700, 20)
    clean = [(n, random_text(n, 40 + 20 * n)) for n in range(100)]
    low_quality = [
        (200 + n, random_text(200 + n).upper().replace(" ", "!! ")) for n in range(40)
    ]
    exact_dup = (300, clean[5][1])
    near_dup = (301, clean[99][1].replace(" ", "  ", 1))
    contaminated = (302, f"{random_text(302)} {passage}")
    # Empty texts are labelled high quality here, and the spaces-only text resembles them. The other blank text's label is held out.
    spaces_only = (911, "  ")
    held_out_blank = (902, " \t\r\n\v\f")
    rows = [
        *clean,
        *low_quality,
        exact_dup,
        near_dup,
        contaminated,
        spaces_only,
        *edge_case_rows(20_000),
    ]
    labels = {doc_id: 1 for doc_id, _ in rows if doc_id is not None} | {
        doc_id: 0 for doc_id, _ in low_quality
    }
    data_dir = write_data_dir(tmp_path, rows, labels, [(1, passage), (2, None)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    remaining = to_multiset(rows)
    expected_drops = [
        [*low_quality, held_out_blank],
        [clean[5], (900, None), (910, random_text(910))],
        [near_dup, spaces_only],
        [contaminated],
    ]
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, expected_drops):
        docs = materialize(stage(spark, docs, data_dir))
        remaining = remaining - to_multiset(dropped)
        assert docs.dtypes == input_dtypes
        assert to_multiset(docs.select("doc_id", "text")) == remaining

    pieces = corpus_pipeline.run(spark, data_dir)
    assert to_multiset(pieces.filter("piece = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


def test_empty_tables(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_data_dir(tmp_path, [], {}, []))
    assert pieces.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert pieces.collect() == []
