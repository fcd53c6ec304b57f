"""Find benchmark passages in documents by winnowing, in built-in functions only.

Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).
Of the k-grams within each run of ``window_words`` words, the one with the least hash is a fingerprint. Two
texts that share such a run pick the same k-gram in it, so joining fingerprints misses none. A hit is then
extended to the runs around it, which are compared word for word, so a hash collision adds none either.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    can_broadcast,
    null_to_empty,
    tokenize_words,
    join_findings,
    exclude_documents,
)
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize

# A k-gram competes as one long: its hash, then its position, which settles ties to the left, then k.
_POSITION_BITS, _K_BITS = 31, 6
# The most rows of two longs that a Bloom filter has. With ten million fingerprints it lets about 1% of others pass.
_BLOOM_FILTER_BLOCKS = 1 << 21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_key``, ``n_words``, the shared ``spans`` and their ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or
    all of a shorter item. Spans are the maximal runs of words inside occurrences of windows, as ``start`` and
    ``end`` (from 0, the end excluded). ``gram_words`` changes the cost but never the result.

    Whole texts are searched; a null or empty one, on either side, has no words. Ids may be null, and a repeated
    row is answered each time. A repeated item counts once, and one with a null id marks spans unnamed.
    """
    texts, runs, windows = _find_candidate_windows(
        documents, benchmark, window_words, gram_words
    )
    # Templated items share their prompts. So an occurrence carries one stand-in for all the items that own its
    # window, and those are listed only at the end, once for each distinct combination of owners.
    owners = windows.withColumn("item", fingerprint("item_id")).groupBy("window")
    owners = materialize(owners.agg(multiset_fingerprint("item").alias("owner")))
    found = materialize(
        _merge_spans(join_lookup(runs, owners, "window").drop("window"))
    )
    members = windows.join(owners, "window").select("owner", "item_id").distinct()
    combinations = (
        found.select("owners").distinct().withColumn("owner", explode("owners"))
    )
    named = join_lookup(combinations, members, "owner").groupBy("owners")
    named = named.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    return join_findings(
        texts, materialize(join_lookup(found, named, "owners").drop("owners"))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """The rows, with all their columns, that hold no window of the benchmark. Repeated rows stay or go together."""
    _, runs, windows = _find_candidate_windows(
        documents, benchmark, window_words, gram_words
    )
    occurrences = join_lookup(
        runs, windows.select("window").distinct(), "window", "left_semi"
    )
    return exclude_documents(
        documents, materialize(occurrences.select(*DOCUMENT_KEY).distinct())
    )


def _find_candidate_windows(
    documents: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ``n_words`` of each input row, its runs that may be a ``window``, and the windows of each ``item_id``."""
    if not (window_words > 0 and 0 < gram_words < 1 << _K_BITS):
        raise ValueError(
            f"window_words must be positive, and gram_words from 1 to {(1 << _K_BITS) - 1}."
        )
    items = benchmark.select(
        "item_id", tokenize_words(null_to_empty("text")).alias("words")
    )
    items = materialize(
        items.withColumn("length", least(size("words"), lit(window_words)))
    ).filter("length > 0")
    lengths = sorted(
        length for (length,) in items.select("length").distinct().collect()
    ) or [window_words]

    own_size = col("k") == least("length", lit(gram_words))
    wanted = (
        winnow(items, lengths, gram_words)
        .filter(own_size)
        .select("fingerprint")
        .distinct()
    )
    texts = select_keyed_texts(documents).select(
        *DOCUMENT_KEY, tokenize_words("text").alias("words")
    )
    hits = materialize(
        _match_fingerprints(
            winnow(texts, lengths, gram_words), materialize(wanted), window_words
        )
    )

    return (
        hits.filter("is_first").select(*DOCUMENT_KEY, "n_words"),
        _extend_matches(hits, lengths, gram_words),
        _benchmark_windows(items),
    )


def winnow(texts: DataFrame, lengths: Sequence[int], gram_words: int) -> DataFrame:
    """Add a row of ``pos``, ``k``, ``fingerprint`` and ``is_first`` for each fingerprint of the array ``words``.

    Every run of one of the ``lengths`` holds a fingerprint that its own words decide. A text without any
    keeps one row.
    """
    shortest_run = {
        min(length, gram_words): length for length in sorted(lengths, reverse=True)
    }
    ranked = texts.withColumns({f"grams_{k}": _rank_ngrams(k) for k in shortest_run})
    minima = concat(
        *(_window_minima(col(f"grams_{k}"), k, run) for k, run in shortest_run.items())
    )
    picked = ranked.withColumn("minima", minima).select(
        *texts.columns, posexplode_outer("minima").alias("n", "pick")
    )
    pos = shiftright("pick", _K_BITS).bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
    k = col("pick").bitwiseAND((1 << _K_BITS) - 1).cast("int")
    return picked.select(
        *texts.columns,
        pos.alias("pos"),
        k.alias("k"),
        xxhash64(F.slice("words", pos + 1, k)).alias("fingerprint"),
        (coalesce("n", lit(0)) == 0).alias("is_first"),
    )


def _rank_ngrams(k: int) -> Column:
    def rank(word: Column, pos: Column) -> Column:
        gram_hash = xxhash64(word, *(get("words", pos + step) for step in range(1, k)))
        return shiftleft(gram_hash, _POSITION_BITS + _K_BITS).bitwiseOR(
            shiftleft(pos.cast("long"), _K_BITS) + k
        )

    return transform("words", rank)


def _window_minima(grams: Column, k: int, run: int) -> Column:
    firsts = F.slice(grams, 1, greatest(size(grams) - run + 1, lit(0)))
    if run == k:
        return firsts
    steps = range(1, run - k + 1)
    return array_distinct(
        transform(
            firsts, lambda gram, pos: least(gram, *(grams[pos + n] for n in steps))
        )
    )


def _match_fingerprints(
    fingerprints: DataFrame, wanted: DataFrame, window_words: int
) -> DataFrame:
    """The fingerprints that the benchmark has too, with the words around them, and the first of every text."""
    context_start = greatest(col("pos") + col("k") - window_words, lit(0))
    located = fingerprints.withColumns(
        {
            "n_words": size("words").cast("long"),
            "context_start": context_start,
            "context": F.slice(
                "words", context_start + 1, col("pos") + window_words - context_start
            ),
        }
    ).drop("words")
    marked = wanted.withColumn("is_wanted", lit(True))
    is_hit = col("is_wanted").isNotNull()
    if can_broadcast(wanted):
        joined = located.join(broadcast(marked), "fingerprint", "left")
    else:
        candidates = add_bloom_filter_match(located, wanted).filter(
            "may_match OR is_first"
        )
        joined = join_lookup(materialize(candidates), marked, "fingerprint", "left")
    return joined.filter(is_hit | col("is_first")).select(
        *DOCUMENT_KEY,
        "n_words",
        "is_first",
        "pos",
        "k",
        "context_start",
        when(is_hit, col("context")).alias("context"),
    )


def add_bloom_filter_match(
    rows: DataFrame, wanted: DataFrame, blocks: int = _BLOOM_FILTER_BLOCKS
) -> DataFrame:
    """Add ``may_match``, which is true for every ``fingerprint`` that is in ``wanted`` and for few others.

    A Bloom filter of 64-bit ``blocks`` is broadcast in place of a benchmark of any size, so that the bulk of the
    corpus need not be shuffled to meet it.
    """
    block = pmod("fingerprint", lit(blocks)).alias("block")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {at}) & 63))"
            for at in (40, 46, 52, 58)
        )
    )
    bloom = wanted.groupBy(block).agg(bit_or(bits).alias("set_bits"))
    joined = rows.select("*", block).join(broadcast(bloom), "block", "left")
    return joined.select(
        *rows.columns,
        col("set_bits").bitwiseAND(bits).eqNullSafe(bits).alias("may_match"),
    )


def _extend_matches(
    hits: DataFrame, lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Grow each hit to the left and right into every run that could be a window."""
    sized = hits.filter("context IS NOT NULL").withColumn(
        "length", explode(lit(list(lengths)))
    )
    runs = sized.filter(col("k") == least("length", lit(gram_words))).withColumn(
        "start", expr("explode(sequence(pos + k - length, pos))")
    )
    return runs.filter("start >= 0 AND start + length <= n_words").selectExpr(
        *DOCUMENT_KEY,
        "start",
        "start + length AS end",
        "array_join(slice(context, start - context_start + 1, length), ' ') AS window",
    )


def _benchmark_windows(items: DataFrame) -> DataFrame:
    starts = items.withColumn(
        "start", expr("explode(sequence(1, size(words) - length + 1))")
    )
    return starts.selectExpr(
        "item_id", "array_join(slice(words, start, length), ' ') AS window"
    ).distinct()


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Unite the occurrences that overlap or touch. Those of repeated rows are dropped before they meet in a task."""
    in_order = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = occurrences.distinct().withColumn(
        "opens", when(col("start") <= reached, 0).otherwise(1)
    )
    extent = struct(
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
    )
    spans = (
        marked.withColumn("span_no", F.sum("opens").over(in_order))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(extent.alias("span"), collect_set("owner").alias("owners"))
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("span")).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("owners")))).alias("owners"),
    )
