import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import plans, plans_sql
from tallyloom.llm.components import connected_components
from tallyloom.llm.jaccard import drop_near_duplicates, jaccard_join
from tallyloom.llm.set_trie import OrderedSets, similar_sets
from tallyloom.llm.texts import lengths_to_offsets
from tallyloom.runtime.settings import overridden
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    replace_word,
    split_words,
)
from tests.support import assert_same_table, get_physical_plan, run_sql

sets_with_unique_elements = st.lists(
    st.tuples(st.frozensets(st.integers(0, 9), min_size=1), st.integers(0, 2))
)


def join_by_brute_force(rows, shingle_size, threshold):
    shingles = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        shingles.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]
    ]
    edges = [
        (a, b)
        for a in valid_indices
        for b in valid_indices
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    component = [doc_id for doc_id, _ in rows]
    while pending_edges := [(a, b) for a, b in edges if component[a] > component[b]]:
        for a, b in pending_edges:
            component[a] = min(component[a], component[b])
    return [
        (doc_id, len(shingles[i]), component[i], sum(i == a != b for a, b in edges))
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_texts():
    base = generate_text("base", 104)
    variants = [
        replace_word(base, position, "changed") for position in range(0, 104, 4)
    ]
    chain_words = generate_text("drift", 200).split()
    chain = [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    words = generate_text("tie", 104).split()
    threshold_boundary_texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
    ]
    return [
        *[base] * 12,
        *variants,
        *chain,
        *threshold_boundary_texts,
        "A  b\nC",
        "a b c",
        "a b",
        "É",
        "é",
        "",
        None,
    ]


@given(
    sets_with_unique_elements,
    sets_with_unique_elements,
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
@settings(deadline=None, max_examples=200)
def test_trie_search_matches_brute_force(indexed_sets, probe_sets, threshold):
    def to_ordered_sets(sets):
        tokens = np.array(
            [token for shared, _ in sets for token in sorted(shared)], np.int64
        )
        sizes = np.array(
            [len(shared) + n_unique for shared, n_unique in sets], np.int64
        )
        return OrderedSets(
            tokens,
            lengths_to_offsets(np.array([len(shared) for shared, _ in sets], np.int64)),
            sizes,
        )

    pairs = [
        (a, b)
        for a, matches in similar_sets(
            to_ordered_sets(indexed_sets), to_ordered_sets(probe_sets), threshold
        )
        for b in matches
    ]
    assert sorted(pairs) == [
        (a, b)
        for a, (shared_a, n_unique_a) in enumerate(indexed_sets)
        for b, (shared_b, n_unique_b) in enumerate(probe_sets)
        if len(shared_a & shared_b)
        >= threshold * (len(shared_a | shared_b) + n_unique_a + n_unique_b)
    ]


def test_links_and_components_match_brute_force_across_many_shards(spark, at_any_scale):
    rows = make_edge_case_rows(*make_near_duplicate_texts())
    joined_df = jaccard_join(
        with_conflicting_columns(create_documents_df(spark, rows), "n_links"),
        shard_weight=700,
    )
    assert_same_rows(joined_df.collect(), join_by_brute_force(rows, 5, Fraction(4, 5)))


def test_keeps_one_document_per_near_duplicate_group(spark):
    base = generate_text("base", 100)
    rows = [
        (5, base),
        (3, replace_word(base, 50, "other")),
        (9, base),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [
        (7, "same id"),
        (7, "again"),
        (1, None),
        (2, None),
        (None, base),
        (None, base),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(deduplicated)
    assert_same_rows((row[:2] for row in deduplicated), [rows[1], *rows[4:]])


def test_drops_duplicates_without_reshuffling_texts(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 9, 40)) for doc_id in range(10)]
    ).localCheckpoint()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(9))


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_join(create_documents_df(spark, []), threshold=0)


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(100, 130), 30)
    edges = [
        *zip(range(30), range(1, 31)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(200, 240)),
    ]
    components_df = connected_components(
        create_local_df(spark, [*edges, (500, 500), edges[0]], "a bigint, b bigint")
    )
    assert_same_rows(
        components_df.collect(),
        {(node, node // 100 * 100) for edge in edges for node in edge},
    )


def test_jaccard_components_plan(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_table(
        plans.jaccard_components(spark, data_dir).toArrow(),
        run_sql(plans_sql.JACCARD_COMPONENTS_SQL, data_dir),
    )
