"""Remove long repeated passages by compacting the corpus's De Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``.

1. Split each text into segments: runs of windows that share a minimizer, the short n-gram with
   the smallest hash. Identical windows have the same minimizer, so a segment whose minimizer
   occurs only once contains no duplicates and is excluded from the graph.
2. If all segments of a minimizer are identical, they already form one non-branching path and are
   added as a single long edge. Other segments are added as one edge per window.
3. Join repeated edges on their nodes, and compact those that always occur consecutively into
   paths.
4. Verify each path against the source texts. It counts as repeated only if the words at its
   offsets match in at least two occurrences.

Steps 1 and 2 follow Chikhi, Limasset and Medvedev, "Compacting de Bruijn graphs from sequencing
data quickly and in low memory" (2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassebog.errors import SettingsError
from kassebog.functions.evaluation import let
from kassebog.llm.batches import (
    flatten_lists,
    build_list_array,
    map_batches,
    map_slices,
    offsets_of,
    slice_batches,
)
from kassebog.llm.staging import broadcast_if_small, stage, stage_small_table
from kassebog.llm.words import (
    WORD_PATTERN,
    hash_ngrams,
    reduce_sliding_windows,
    split_words,
    select_texts,
    hash_words,
)

# A global word position (``place``) is a partition ID followed by this many bits of word offset.
_POSITION_BITS = 40
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_EDGE_COLUMNS = ("text_no", "copies", "start", "place", "length", "source", "target")


def remove_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (remaining
    words joined by spaces) and ``removed`` (removed word ranges, zero-based and end-exclusive).

    All occurrences are removed, including repeats within a document. Null texts have no words,
    texts shorter than the window keep every word, and long texts are not truncated. Each row is a
    separate document regardless of its ID, so duplicate rows count as repeats of each other.
    Other columns are ignored, and empty input produces empty output.
    """
    if window_words < 2:
        raise SettingsError("a window needs at least two words")
    input_df = select_texts(docs)
    minimizers = stage_small_table(
        _find_repeated_minimizers(input_df, window_words), "repeated-minimizers"
    )
    texts = (
        input_df.withColumn("text_hash", F.xxhash64("text"))
        .join(
            broadcast_if_small(minimizers.select("text_hash")), "text_hash", "left_semi"
        )
        .groupBy("text_hash", "text")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {"text_no": F.monotonically_increasing_id(), "digest": _digest("text")}
        )
    )
    texts = stage(texts, "distinct-texts")
    edges = stage(
        _build_candidate_edges(texts.join(minimizers, "text_hash"), window_words),
        "edges",
    )
    paths = _compact_paths(edges)
    start = F.col("start").cast("int")
    n_words = (F.col("n_edges") + window_words - 1).cast("int")
    spans = edges.join(paths, ["source", "target"]).select(
        "text_no",
        F.struct(start.alias("start"), n_words.alias("n_words")).alias("span"),
    )
    verified_spans = stage_small_table(_verify_spans(spans, texts), "repeated-spans")
    docs_with_spans = input_df.withColumn("digest", _digest("text")).join(
        verified_spans, "digest", "left"
    )
    return map_slices(
        docs_with_spans.drop("digest"),
        ["text", "starts", "ends"],
        _remove_spans,
        "n_words bigint, n_removed bigint, kept_text string, "
        "removed array<struct<start: bigint, end: bigint>>",
    )


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _segment_by_minimizer(
    word_hashes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's first window index and minimizer. Requires at least ``k`` words."""
    ngram_size = -(-k // 3)
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    sort_keys = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    min_idx = (
        reduce_sliding_windows(sort_keys, k - ngram_size + 1, np.minimum)
        & _LOW_32_BITS_MASK
    ).view(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], min_idx[1:] != min_idx[:-1]]))
    return starts, ngram_hashes[min_idx[starts]].view(np.int64)


def _find_repeated_minimizers(docs: DataFrame, k: int) -> DataFrame:
    """Return the ``repeated`` minimizers for each text hash.

    ``varied`` is the subset whose segments differ between occurrences. Text hash collisions are
    harmless: they only add unnecessary minimizers to the colliding texts.
    """

    def hash_segments(texts: pa.Array) -> list[pa.Array]:
        minimizers, content_hashes = [], []
        for word_hashes in hash_words(texts):
            segment_minimizers = segment_hashes = np.empty(0, np.int64)
            if len(word_hashes) >= k:
                starts, segment_minimizers = _segment_by_minimizer(word_hashes, k)
                segment_hashes = np.add.reduceat(
                    hash_ngrams(word_hashes, k), starts
                ).view(np.int64)
            minimizers.append(segment_minimizers)
            content_hashes.append(segment_hashes)
        offsets = offsets_of(list(map(len, minimizers)))
        return [
            build_list_array(offsets, np.concatenate(values))
            for values in (minimizers, content_hashes)
        ]

    hashed_texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    output_schema = "minimizer array<bigint>, content array<bigint>"
    segments = stage(
        map_slices(hashed_texts, ["text"], hash_segments, output_schema), "segments"
    )
    repeated_minimizers = (
        segments.select(F.inline(F.arrays_zip("minimizer", "content")))
        .groupBy("minimizer")
        .agg(
            F.count("*").alias("n"),
            (F.min("content") < F.max("content")).alias("is_varied"),
        )
        .filter(F.col("n") > 1)
    )
    return (
        segments.select("text_hash", F.explode("minimizer").alias("minimizer"))
        .join(
            stage_small_table(repeated_minimizers.drop("n"), "minimizers"), "minimizer"
        )
        .groupBy("text_hash")
        .agg(
            F.collect_set("minimizer").alias("repeated"),
            F.collect_set(F.when(F.col("is_varied"), F.col("minimizer"))).alias(
                "varied"
            ),
        )
    )


def _build_candidate_edges(texts: DataFrame, k: int) -> DataFrame:
    """Return each occurrence of a potentially repeated edge, with its ``length`` in windows."""

    def extract_edges(
        word_hashes: np.ndarray, repeated: np.ndarray, varied: np.ndarray
    ) -> tuple:
        starts, minimizers = _segment_by_minimizer(word_hashes, k)
        nodes = hash_ngrams(word_hashes, k - 1).view(np.int64)
        lengths = np.diff(starts, append=len(nodes) - 1)
        is_edge_start = np.repeat(np.isin(minimizers, varied), lengths)
        is_edge_start[starts] = True
        edge_starts = np.flatnonzero(is_edge_start)
        edge_ends = np.append(edge_starts[1:], len(nodes) - 1)
        is_candidate = np.repeat(np.isin(minimizers, repeated), lengths)[edge_starts]
        edge_starts = edge_starts[is_candidate]
        edge_ends = edge_ends[is_candidate]
        return (
            edge_starts,
            edge_ends - edge_starts,
            nodes[edge_starts],
            nodes[edge_ends],
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId() << _POSITION_BITS
        for batch in slice_batches(batches, "text"):
            edge_arrays = [np.empty((len(_EDGE_COLUMNS), 0), np.int64)]
            for row_idx, word_hashes in enumerate(hash_words(batch["text"])):
                if len(word_hashes) >= k:
                    minimizer_lists = (
                        batch[name][row_idx].values.to_numpy()
                        for name in ("repeated", "varied")
                    )
                    starts, *edge_fields = extract_edges(word_hashes, *minimizer_lists)
                    text_fields = (
                        batch[name][row_idx].as_py() for name in ("text_no", "copies")
                    )
                    edge_arrays.append(
                        np.broadcast_arrays(
                            *text_fields, starts, position + starts, *edge_fields
                        )
                    )
                    position += len(word_hashes)
            yield pa.record_batch(list(np.hstack(edge_arrays)), _EDGE_COLUMNS)

    input_df = texts.select("text_no", "copies", "text", "repeated", "varied")
    return map_batches(
        input_df,
        process_partition,
        ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS),
    )


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first edge and ``n_edges`` of each maximal non-branching repeated path.

    A node is non-branching if one edge ends at exactly the positions where another starts, which
    is tested by joining on position checksums. Edges left unmatched by that join are the path
    endpoints. Every occurrence of a path is complete, so when ordered by first occurrence the
    n-th head pairs with the n-th tail, and one more join compacts paths of any length.
    """
    end = F.col("place") + F.col("length")
    repeated_edges = (
        edges.groupBy("source", "target")
        .agg(
            F.sum("copies").alias("n"),
            F.min("place").alias("place"),
            F.min("length").alias("length"),
            F.bit_xor(F.xxhash64("place")).alias("departures"),
            F.bit_xor(F.xxhash64(end)).alias("arrivals"),
        )
        .filter(F.col("n") > 1)
    )
    repeated_edges = stage(repeated_edges.drop("n"), "repeated-edges")
    outgoing = repeated_edges.selectExpr(
        "source AS node", "departures AS visits", "place", "target"
    )
    incoming = repeated_edges.selectExpr(
        "target AS node", "arrivals AS visits", "place + length AS end"
    )
    endpoints = outgoing.join(incoming, ["node", "visits"], "full").filter(
        "place IS NULL OR end IS NULL"
    )
    endpoints = stage_small_table(endpoints.drop("visits"), "path-ends")

    def rank_endpoints(position_col: str) -> DataFrame:
        partition_id = F.shiftright(position_col, _POSITION_BITS)
        rank = F.row_number().over(
            Window.partitionBy(partition_id).orderBy(position_col)
        )
        return endpoints.filter(F.col(position_col).isNotNull()).withColumns(
            {"task": partition_id, "number": rank}
        )

    heads = rank_endpoints("place").drop("end")
    tails = rank_endpoints("end").select("task", "number", "end")
    return heads.join(tails, ["task", "number"]).selectExpr(
        "node AS source", "target", "end - place AS n_edges"
    )


def _verify_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``starts`` and ``ends`` of confirmed repeated spans for each text ``digest``."""

    def hash_spans(words: Column) -> Column:
        def hash_span(span: Column) -> Column:
            passage = F.array_join(F.slice(words, span.start + 1, span.n_words), " ")
            return F.struct(
                span.alias("span"), F.substring(_digest(passage), 1, 16).alias("words")
            )

        return F.transform("spans", hash_span)

    hashed_spans = (
        spans.groupBy("text_no")
        .agg(F.collect_list("span").alias("spans"))
        .join(texts, "text_no")
        .select(
            "text_no",
            "copies",
            F.inline(
                let(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), hash_spans)
            ),
        )
    )
    hashed_spans = stage_small_table(hashed_spans, "spelled-spans")
    duplicates = (
        hashed_spans.groupBy("words")
        .agg(F.sum("copies").alias("n"))
        .filter(F.col("n") > 1)
    )
    return (
        hashed_spans.join(
            stage_small_table(duplicates.drop("n"), "passages"), "words", "left_semi"
        )
        .groupBy("text_no")
        .agg(F.collect_list("span").alias("spans"))
        .join(texts, "text_no")
        .select(
            "digest",
            F.col("spans.start").alias("starts"),
            F.transform("spans", lambda span: span.start + span.n_words).alias("ends"),
        )
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> list:
    """Remove possibly overlapping spans; return word counts, remaining text and removed ranges."""
    words = split_words(texts)
    offsets = words.offsets.to_numpy().astype(np.int64)
    # Pad each text by one position so that ranges in adjacent texts do not merge.
    padded_offsets = offsets + np.arange(len(offsets))

    def count_boundaries(positions: pa.Array) -> np.ndarray:
        span_offsets, values = flatten_lists(positions)
        return np.bincount(
            np.repeat(padded_offsets[:-1], np.diff(span_offsets)) + values,
            minlength=padded_offsets[-1],
        )

    is_covered = np.cumsum(count_boundaries(starts) - count_boundaries(ends)) > 0
    is_kept = ~np.delete(is_covered, padded_offsets[1:] - 1)
    kept_offsets = offsets_of(is_kept)[offsets]
    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    )
    range_offsets = np.searchsorted(range_starts, padded_offsets)
    text_starts = np.repeat(padded_offsets[:-1], np.diff(range_offsets))
    ranges = pa.StructArray.from_arrays(
        [range_starts - text_starts, range_ends - text_starts], ["start", "end"]
    )
    return [
        np.diff(offsets),
        np.diff(offsets - kept_offsets),
        pc.binary_join(
            build_list_array(kept_offsets, words.values.filter(is_kept)), " "
        ),
        build_list_array(range_offsets, ranges),
    ]
