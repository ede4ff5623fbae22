"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

Each k-gram of words is an edge from the node for its first k - 1 words to the node for its last k - 1.

1. Count fingerprints across the corpus to find edges that may repeat. Each run of them in a document is a *walk*.
2. A node is a *junction* unless every walk enters and leaves it the same way. Joining walks to junctions splits them
   into non-branching *paths*, and a walk that overlaps a path covers all of it (as in TwoPaCo, Minkin et al., 2017).
3. Compare each path's source text by SHA-256, once per path instead of once per edge.
   A path whose text occurs only once is a fingerprint collision; all others are repeated spans.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.names import unique_column_name
from tallyloom.llm.census import CountLookup, with_corpus_counts
from tallyloom.llm.frames import (
    map_batches,
    materialize_with_size,
    release_memory,
    sql_type,
    store,
    text_or_empty,
    expand_struct,
)
from tallyloom.llm.identity import with_row_identity
from tallyloom.llm.texts import (
    WordBatch,
    pack_binary,
    batch_slices,
    span_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tallyloom.operators.joins import Sized, lookup_join, sparse_lookup_join
from tallyloom.runtime.settings import set_default_arrow_batch_size
from tallyloom.runtime.storage import release

DEFAULT_WINDOW = 35


def remove_repeated_spans(
    docs: DataFrame,
    window: int = DEFAULT_WINDOW,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Remove from ``text`` every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, within and across documents, and are matched against the original input. Adds
    ``n_words`` and ``n_removed``. Words are removed with their trailing whitespace; everything else is preserved.

    Null, empty and short texts are returned unchanged. Duplicate rows count as repeats of each other, and rows that
    only share a key, or have a null key, are separate documents. Empty input gives an empty result.
    Because texts are long, this calls :func:`set_default_arrow_batch_size` on the session.
    """
    row_id_col = unique_column_name("place", docs)
    spans_col = unique_column_name("spans", docs)
    docs_with_id = with_row_identity(docs, row_id_col, key, text)
    spans = _find_spans(
        docs_with_id.select(row_id_col, text).toDF("key", "text"), window
    )
    spans_by_doc = spans.groupBy(F.col("key").alias(row_id_col)).agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    )
    span_lookup = materialize_with_size(spans_by_doc)
    release(spans)

    @F.arrow_udf(f"`{text}` string, n_words bigint, n_removed bigint")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for row_slice in batch_slices(texts):
                columns = _remove_spans(texts[row_slice], span_lists[row_slice])
                yield pa.StructArray.from_arrays(
                    columns, [text, "n_words", "n_removed"]
                )
        release_memory()

    set_default_arrow_batch_size(docs.sparkSession)
    joined = sparse_lookup_join(docs_with_id, span_lookup, row_id_col, "left")
    return expand_struct(joined, remove_spans_udf(text, spans_col)).drop(
        row_id_col, spans_col
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = DEFAULT_WINDOW,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for each half-open span of word indices in which every window repeats."""
    docs_with_id = with_row_identity(
        docs.select(key, text).toDF("id", "text"), "key", "id", "text"
    )
    return _find_spans(docs_with_id, window).select(
        F.col("key.id").alias(key), "start", "end"
    )


def _find_spans(docs: DataFrame, window: int) -> DataFrame:
    """Find the repeated spans in a DataFrame with a ``text`` column and a row identity ``key``."""
    if window < 2:
        raise ValueError("a window needs at least two words")
    keyed_texts = docs.select("key", text_or_empty("text").alias("text"))
    occurrences = store(
        with_corpus_counts(
            keyed_texts,
            lambda texts: WordBatch(texts).windows(window)[1],
            lambda batch, count_lookup: _extract_candidate_walks(
                batch, count_lookup, window
            ),
            f"key {sql_type(keyed_texts, 'key')}, offset int, edges int, walk binary, text binary",
        )
    )
    distinct_walks = occurrences.groupBy("walk").agg(
        F.count("*").alias("copies"),
        F.first("edges").alias("edges"),
        F.first("text").alias("text"),
    )
    walks = store(distinct_walks.withColumn("walk_no", F.monotonically_increasing_id()))
    paths = _compact_walks(walks, window)
    verified = _verified_spans(paths)
    joined = lookup_join(
        occurrences.select("key", "offset", "walk"),
        verified,
        "walk",
        uses=walks.select("walk", "copies"),
    )
    exploded = joined.select(
        "key", "offset", F.inline(F.arrays_zip("first_edges", "end_edges"))
    )
    start = F.col("offset") + F.col("first_edges")
    end = F.col("offset") + F.col("end_edges") + (window - 1)
    spans = store(exploded.select("key", start.alias("start"), end.alias("end")))
    release(occurrences, walks, paths, verified.frame)
    return spans


def _compact_walks(walks: DataFrame, window: int) -> DataFrame:
    """Split walks at junctions into paths, each with an edge range ``[first, end)`` and a ``digest`` of its words."""
    nodes = map_batches(
        walks.select("walk_no", "text"),
        lambda batch: _extract_nodes(batch, window),
        "walk_no bigint, step int, node bigint, turn bigint",
    )
    is_branching = (F.min("turn") != F.max("turn")).alias("branching")
    junctions = materialize_with_size(
        nodes.groupBy("node").agg(is_branching).filter("branching").select("node")
    )
    junction_visits = lookup_join(nodes.drop("turn"), junctions, "node", "left_semi")
    walks_with_junctions = walks.join(
        junction_visits.groupBy("walk_no").agg(F.collect_list("step").alias("steps")),
        "walk_no",
        "left",
    )
    boundaries = F.array_sort(
        F.array_union(F.array(F.lit(0), "edges"), F.coalesce("steps", F.array()))
    )
    paths = store(
        map_batches(
            walks_with_junctions.select(
                "walk", "copies", "text", boundaries.alias("borders")
            ),
            lambda batch: _extract_paths(batch, window),
            "walk binary, copies bigint, first int, end int, digest binary",
        )
    )
    release(junctions.frame)
    return paths


def _verified_spans(paths: DataFrame) -> Sized:
    """Drop paths whose digest occurs only once, and return the start and end edges of each walk's remaining runs."""
    singletons = materialize_with_size(
        paths.groupBy("digest")
        .agg(F.sum("copies").alias("n"))
        .filter("n = 1")
        .select("digest")
    )
    repeated_paths = lookup_join(paths, singletons, "digest", "left_anti")
    starts = F.collect_list("first")
    ends = F.collect_list("end")
    spans = materialize_with_size(
        repeated_paths.groupBy("walk").agg(
            F.array_sort(F.array_except(starts, ends)).alias("first_edges"),
            F.array_sort(F.array_except(ends, starts)).alias("end_edges"),
        )
    )
    release(singletons.frame)
    return spans


def _extract_candidate_walks(
    batch: pa.RecordBatch, count_lookup: CountLookup, window: int
) -> list:
    """Extract maximal runs of possibly repeated edges.

    Returns columns for the row key, word offset, edge count, digest and whitespace-normalised text.
    """
    words = WordBatch(batch["text"])
    edge_starts, edge_hashes = words.windows(window)
    is_candidate = np.zeros(len(words), bool)
    is_candidate[edge_starts[count_lookup(edge_hashes) > 1]] = True
    # No edge starts at the last word of a text, so runs never cross text boundaries.
    boundaries = np.flatnonzero(np.diff(is_candidate, prepend=False))
    starts = boundaries[0::2]
    n_edges = boundaries[1::2] - boundaries[0::2]
    row_idx = np.searchsorted(words.offsets, starts, "right") - 1

    word_idx = concat_ranges(starts, n_edges + window - 1)
    lengths = words.ends[word_idx] - words.starts[word_idx] + 1
    walk_bytes = words.data[concat_ranges(words.starts[word_idx], lengths)]
    word_offsets = lengths_to_offsets(lengths)
    walk_bytes[word_offsets[1:] - 1] = ord(" ")
    offsets = word_offsets[lengths_to_offsets(n_edges + window - 1)]
    digests = _span_digests(walk_bytes, offsets[:-1], offsets[1:])
    return [
        batch["key"].take(row_idx),
        starts - words.offsets[row_idx],
        n_edges,
        digests,
        pack_binary(walk_bytes, offsets),
    ]


def _extract_nodes(batch: pa.RecordBatch, window: int) -> list:
    """Extract each node a walk visits, with a hash of its incoming and outgoing edges. A missing edge counts as 0."""
    words = WordBatch(batch["text"])
    node_starts, node_hashes = words.windows(window - 1)
    edge_starts, edge_hashes = words.windows(window)
    out_edges = np.zeros(len(words), np.uint64)
    out_edges[edge_starts] = edge_hashes
    edge_pair_hashes = (
        out_edges[node_starts - 1] * np.uint64(3) + out_edges[node_starts]
    )
    row_idx = segment_ids(words.offsets)[node_starts]
    return [
        batch["walk_no"].take(row_idx),
        node_starts - words.offsets[row_idx],
        node_hashes.view(np.int64),
        edge_pair_hashes.view(np.int64),
    ]


def _extract_paths(batch: pa.RecordBatch, window: int) -> list:
    words = WordBatch(batch["text"])
    boundaries = batch["borders"].flatten().to_numpy()
    walk_idx = segment_ids(
        lengths_to_offsets(batch["borders"].value_lengths().to_numpy())
    )
    start_idx = np.flatnonzero(walk_idx[1:] == walk_idx[:-1])
    row_idx = walk_idx[start_idx]
    starts = boundaries[start_idx]
    ends = boundaries[start_idx + 1]
    base_offsets = words.offsets[row_idx]
    digests = _span_digests(
        words.data,
        words.starts[base_offsets + starts],
        words.ends[base_offsets + ends + window - 2],
    )
    return [
        batch["walk"].take(row_idx),
        batch["copies"].take(row_idx),
        starts,
        ends,
        digests,
    ]


def _span_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    return [
        hashlib.sha256(data[start:end]).digest()
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    """Remove ``spans`` from each text and return the remaining text, original word count and removed word count."""
    words = WordBatch(texts)
    base_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    is_removed = span_mask(len(words), starts, ends)

    # Each removal extends to the next word, or to the newline that WordBatch appends to the text.
    removed_idx = np.flatnonzero(is_removed)
    text_ends = words.byte_offsets[1:] - 1
    removal_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1],
        text_ends[segment_ids(words.offsets)[removed_idx]],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        concat_ranges(
            words.starts[removed_idx], removal_ends - words.starts[removed_idx]
        )
    ] = False
    keep_mask[text_ends] = False
    cleaned_texts = pack_binary(
        words.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, words.byte_offsets)),
    ).view(pa.string())
    return [
        pc.if_else(texts.is_null(), None, cleaned_texts),
        words.counts,
        segment_sums(is_removed, words.offsets),
    ]
