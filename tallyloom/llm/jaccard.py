"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Corpus-wide counts define a global shingle order, rarest first. Two similar sets must share a shingle within a
   short prefix of each, so prefix filtering prunes most documents immediately.
2. Identical sets are deduplicated. Each remaining set is indexed in one *shard*, chosen by its MinHash so that
   near-duplicates are usually co-located; a MinHash group too large for one shard is salted across several.
3. Each set probes every shard it shares a prefix shingle with exactly once. A shard's trie and a bounded batch
   (``wave``) of its probes form a *tile*, which returns link counts and a spanning forest, never the pairs.
"""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.names import unique_column_name
from tallyloom.llm.census import CountLookup, with_corpus_counts
from tallyloom.llm.components import connected_components
from tallyloom.llm.frames import (
    materialize_with_size,
    store,
    materialize_with_metrics,
    make_table_builder,
    text_or_empty,
)
from tallyloom.llm.identity import with_row_identity
from tallyloom.llm.set_trie import OrderedSets, similar_sets
from tallyloom.llm.texts import (
    WordBatch,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tallyloom.operators.joins import Sized, lookup_join, sparse_lookup_join
from tallyloom.runtime.storage import release

MAX_SHARD_WEIGHT = 2**17
SHARDS_PER_WAVE = 4
# Fixed weight added to each set's token count. Bounds the number of sets, and so pairs, in a tile of very small sets.
SET_OVERHEAD_WEIGHT = 128
# A token holds this many bits of a shingle's hash, with floor(2 * log2(document frequency)) in the high bits.
HASH_BITS = 57


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    text: str = "text",
    key: str = "doc_id",
    shard_weight: int = MAX_SHARD_WEIGHT,
) -> DataFrame:
    """Cluster similar documents, returning each row's integer ``key``, ``n_shingles``, ``component_id``, ``n_links``.

    A document's shingles are its distinct runs of ``width`` words, with A-Z lowercased; a shorter document is a
    single shingle. Two rows are linked if their Jaccard similarity is greater than or equal to ``threshold``.
    ``component_id`` is the smallest key in the connected component, and ``n_links`` counts directly linked rows.
    ``shard_weight`` is the approximate number of shingles per trie and does not affect the result.

    Rows with no words or a null key are never linked. Duplicate rows are linked to each other, whereas rows that
    only share a key are treated as separate documents. Empty input yields an empty result.
    """
    keyed_docs = with_row_identity(
        docs.select(F.col(key).cast("bigint"), text).toDF("id", "text"),
        "key",
        "id",
        "text",
    )
    joined = _similarity_join(keyed_docs, width, threshold, shard_weight)
    return joined.drop("version", "component").withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep the document with the smallest key in each :func:`jaccard_join` component, preserving all columns.

    All rows with a null key are kept. Otherwise at most one copy of a duplicate row is kept, even if it has no words.
    """
    identity_col = unique_column_name("chosen", docs)
    keyed_docs = with_row_identity(
        docs.filter(F.col(key).isNotNull()),
        identity_col,
        F.col(key).cast("bigint"),
        text,
    )
    distinct_docs = keyed_docs.filter(F.col(identity_col)["copy"] == 0).withColumn(
        identity_col, F.col(identity_col).dropFields("copy")
    )
    joined = _similarity_join(
        distinct_docs.select(identity_col, text).toDF("key", "text"),
        width,
        threshold,
        MAX_SHARD_WEIGHT,
    )
    group_key = F.struct(
        "component", F.when(F.col("component").isNull(), F.col("version"))
    ).alias("group")
    by_key = joined.filter("id = component_id").groupBy("id", group_key)
    representatives = by_key.agg(
        F.struct("id", F.min("version").alias("version")).alias(identity_col)
    ).select(identity_col)
    duplicates = materialize_with_size(
        joined.select(F.struct("id", "version").alias(identity_col)).join(
            representatives, identity_col, "left_anti"
        )
    )
    release(joined)
    return (
        sparse_lookup_join(distinct_docs, duplicates, identity_col, "left_anti")
        .drop(identity_col)
        .union(docs.filter(F.col(key).isNull()))
    )


def _similarity_join(
    docs: DataFrame, width: int, threshold: float, shard_weight: int
) -> DataFrame:
    """Run the similarity self-join on rows with a ``text`` column and a row-identity struct ``key``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    keyed_texts = docs.select("key", text_or_empty("text").alias("text"))
    doc_sets = store(
        with_corpus_counts(
            keyed_texts,
            lambda texts: _shingle_sets(texts, width)[0],
            lambda batch, lookup_counts: _build_ordered_sets(
                batch, lookup_counts, width, min_similarity
            ),
            "id bigint, version bigint, size bigint, digest binary, prefix int, tokens array<bigint>",
        )
    )
    distinct_sets = (
        doc_sets.filter("digest IS NOT NULL")
        .groupBy("digest", "size", "prefix")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("tokens").alias("tokens"),
        )
    )
    sets, metrics = materialize_with_metrics(
        distinct_sets.withColumns(
            {
                "set_no": F.monotonically_increasing_id(),
                "weight": F.size("tokens") + SET_OVERHEAD_WEIGHT,
                "anchor": F.array_min(
                    F.transform("tokens", lambda token: token % 2**HASH_BITS)
                ),
            }
        ),
        weight=F.sum("weight"),
        sets=F.count("*"),
    )
    tile_results = _search_tiles(
        sets,
        math.ceil((metrics["weight"] or 1) / shard_weight),
        shard_weight,
        min_similarity,
    )
    link_counts = tile_results.groupBy("set_no", "digest", "id").agg(
        F.sum("matches").alias("n_links")
    )
    components = connected_components(
        tile_results.select("set_no", "root")
    ).withColumnRenamed("node", "set_no")
    labelled_sets = link_counts.join(components, "set_no", "left").withColumn(
        "component", F.coalesce("component", "set_no")
    )
    component_ids = Sized.at_most(
        labelled_sets.groupBy("component").agg(F.min("id").alias("component_id")),
        metrics["sets"],
    )
    set_results = materialize_with_size(
        lookup_join(
            labelled_sets.select("digest", "n_links", "component"),
            component_ids,
            "component",
        )
    )
    doc_metadata = doc_sets.select("id", "version", "size", "digest")
    candidate_docs = lookup_join(
        doc_metadata.filter("digest IS NOT NULL"), set_results, "digest"
    )
    result = store(
        candidate_docs.unionByName(
            doc_metadata.filter("digest IS NULL"), allowMissingColumns=True
        ).select(
            "id",
            "version",
            "component",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
    )
    release(doc_sets, sets, tile_results, set_results.frame)
    return result


def _search_tiles(
    sets: DataFrame, num_shards: int, shard_weight: int, min_similarity: Fraction
) -> DataFrame:
    """Return, per tile and set, the number of other similar rows (``matches``) and a connected set (``root``)."""
    minhash_splits = _compute_split_counts("anchor", sets, shard_weight // 2)
    shard = F.pmod(
        F.xxhash64("anchor", _salt_bucket("family")), F.lit(num_shards)
    ).alias("shard")
    sharded_sets = lookup_join(sets, minhash_splits, "anchor", "left").select(
        *sets.columns, shard
    )

    prefixes = sharded_sets.select(
        "set_no",
        "weight",
        "shard",
        F.explode(F.slice("tokens", 1, "prefix")).alias("token"),
    )
    shards_by_token = prefixes.groupBy("token").agg(
        F.collect_set("shard").alias("shards")
    )
    cross_shard_tokens = materialize_with_size(
        shards_by_token.filter(F.size("shards") > 1)
    )
    cross_shard_sets = (
        lookup_join(prefixes, cross_shard_tokens, "token")
        .groupBy("set_no", "weight")
        .agg(F.collect_set("shards").alias("all"))
    )
    cross_shard_probes = cross_shard_sets.select(
        "set_no", "weight", F.explode(F.array_distinct(F.flatten("all"))).alias("shard")
    )
    shard_probes = store(
        cross_shard_probes.union(
            sharded_sets.select(*cross_shard_probes.columns)
        ).distinct()
    )

    shard_splits = _compute_split_counts(
        "shard", shard_probes, SHARDS_PER_WAVE * shard_weight
    )
    wave_ids = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias(
        "wave"
    )
    payload_cols = ["set_no", "digest", "id", "copies", "size", "tokens"]
    build_side = lookup_join(sharded_sets, shard_splits, "shard", "left").select(
        "shard", wave_ids, *payload_cols
    )
    tile = F.struct("shard", _salt_bucket("wave").alias("wave"))
    tiles_by_set = (
        lookup_join(shard_probes, shard_splits, "shard", "left")
        .groupBy("set_no")
        .agg(F.collect_list(tile).alias("tiles"))
    )
    probe_side = sets.join(tiles_by_set, "set_no").select(
        F.inline("tiles"), *payload_cols
    )

    schema = "set_no bigint, digest binary, id bigint, matches bigint, root bigint"
    build_result = make_table_builder(schema)
    tiles = build_side.groupBy("shard", "wave").cogroup(
        probe_side.toDF(*probe_side.columns).groupBy("shard", "wave")
    )
    tile_results = store(
        tiles.applyInArrow(
            lambda build_rows, probe_rows: build_result(
                _search_tile(build_rows, probe_rows, min_similarity)
            ),
            schema,
        )
    )
    release(
        minhash_splits.frame, cross_shard_tokens.frame, shard_probes, shard_splits.frame
    )
    return tile_results


def _compute_split_counts(group_col: str, sets: DataFrame, max_weight: int) -> Sized:
    """Return the number of splits (``parts``) needed for each group whose total weight exceeds ``max_weight``."""
    return materialize_with_size(
        sets.groupBy(group_col)
        .agg(F.ceil(F.sum("weight") / max_weight).alias("parts"))
        .filter("parts > 1")
    )


def _salt_bucket(namespace: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(namespace), "set_no"), F.coalesce("parts", F.lit(1)))


def _search_tile(
    build_rows: pa.Table, probe_rows: pa.Table, min_similarity: Fraction
) -> list:
    all_rows = pa.concat_tables([probe_rows, build_rows], promote_options="default")
    set_no = all_rows["set_no"].to_numpy()
    copies = all_rows["copies"].to_numpy()
    matches = np.zeros_like(copies)
    root = set_no.copy()
    local_probes = np.flatnonzero(
        np.isin(set_no[: len(probe_rows)], set_no[len(probe_rows) :])
    )
    matches[local_probes] = copies[local_probes] - 1
    for build_index, similar_probes in similar_sets(
        _to_ordered_sets(build_rows), _to_ordered_sets(probe_rows), min_similarity
    ):
        row_index = len(probe_rows) + build_index
        neighbours = similar_probes[set_no[similar_probes] != set_no[row_index]]
        matches[neighbours] += copies[row_index]
        roots = np.append(root[neighbours], root[row_index])
        if roots.min() != roots.max():
            root[np.isin(root, np.unique(roots))] = roots.min()
    return [set_no, all_rows["digest"], all_rows["id"], matches, root]


def _to_ordered_sets(rows: pa.Table) -> OrderedSets:
    tokens = rows["tokens"].combine_chunks()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return OrderedSets(tokens.flatten().to_numpy(), offsets, rows["size"].to_numpy())


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct, sorted shingle hashes as one flat array, plus the per-text offsets."""
    words = WordBatch(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = words.hash_of(
        starts, starts + np.repeat(np.minimum(words.counts, width), counts)
    )
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def _build_ordered_sets(
    batch: pa.RecordBatch,
    lookup_counts: CountLookup,
    width: int,
    min_similarity: Fraction,
) -> list:
    """Return each row's identity, set size and prefix length, plus the digest and shared tokens of join candidates."""
    ids = batch["key"].field("id")
    versions = batch["key"].field("version")
    hashes, offsets = _shingle_sets(batch["text"], width)
    sizes = np.diff(offsets)
    doc_frequencies = lookup_counts(hashes)
    is_shared = doc_frequencies > 1
    min_overlap = -(-sizes * min_similarity.numerator // min_similarity.denominator)
    prefix_lengths = segment_sums(is_shared, offsets) - min_overlap + 1

    digests = [None] * len(batch)
    tokens = [None] * len(batch)
    for row in np.flatnonzero(
        (sizes > 0)
        & (prefix_lengths > 0)
        & ids.is_valid().to_numpy(zero_copy_only=False)
    ):
        span = slice(offsets[row], offsets[row + 1])
        frequency_buckets = (2 * np.log2(doc_frequencies[span])).astype(np.int64)
        row_tokens = frequency_buckets << HASH_BITS | (
            hashes[span] >> np.uint64(64 - HASH_BITS)
        ).astype(np.int64)
        digests[row], tokens[row] = hashlib.sha256(hashes[span]).digest(), np.sort(
            row_tokens[is_shared[span]]
        )
    return [ids, versions, sizes, digests, prefix_lengths, tokens]
