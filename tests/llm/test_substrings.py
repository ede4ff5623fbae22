import random
from collections import Counter

import pytest

from tallyloom.llm import plans, plans_sql, substrings
from tallyloom.llm.census import with_corpus_counts
from tallyloom.llm.substrings import remove_repeated_spans, find_repeated_spans
from tallyloom.runtime.settings import overridden
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def deduplicate_by_brute_force(rows, window):
    words_per_doc = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(
        rows, words_per_doc, ngrams_per_doc, strict=True
    ):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def summarize_rows(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in rows
    ]


def make_small_vocabulary_rows():
    """Generate rows from a three-word vocabulary so the n-gram graph has many branches and cycles."""
    rng = random.Random(3)
    return [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 40))))
        for doc_id in range(40)
    ]


def test_removes_all_occurrences_of_repeated_spans(spark, at_any_scale):
    passage = generate_text("passage", 35)
    short_passage = generate_text("short", 34)
    texts = [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed - 0.5, 7)}"
        for seed in range(25)
    ]
    texts += [
        passage.replace(" ", "\n\t"),
        passage.upper(),
        f"x {short_passage} y",
        f"z {short_passage} w",
    ]
    texts += [
        "echo " * 36,
        "solo " * 35,
        f"{generate_text('inner', 40)} between {generate_text('inner', 40)}",
        *[generate_text(0, 80)] * 12,
    ]
    rows = make_edge_case_rows(*texts)
    cleaned = remove_repeated_spans(
        with_conflicting_columns(create_documents_df(spark, rows), "n_words")
    ).collect()
    assert_same_rows(summarize_rows(cleaned), deduplicate_by_brute_force(rows, 35))
    assert_conflicting_columns_preserved(cleaned)
    assert all(row[:2] in rows for row in cleaned if not row.n_removed)


def test_matches_brute_force_on_cyclic_graph_with_hash_collisions(spark, monkeypatch):
    def with_inflated_corpus_counts(docs_df, hash_fn, process_batch, schema):
        def process_batch_with_collisions(batch, get_counts):
            return process_batch(
                batch, lambda hashes: get_counts(hashes) + (hashes % 2 == 0)
            )

        return with_corpus_counts(
            docs_df, hash_fn, process_batch_with_collisions, schema
        )

    monkeypatch.setattr(substrings, "with_corpus_counts", with_inflated_corpus_counts)
    cleaned = remove_repeated_spans(
        create_documents_df(spark, make_small_vocabulary_rows()), window=7
    ).collect()
    assert_same_rows(
        summarize_rows(cleaned),
        deduplicate_by_brute_force(make_small_vocabulary_rows(), 7),
    )


def test_finds_span_offsets_and_preserves_remaining_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(1, " keep\n\na b  c\tthis \n"), (2, "a b c")]
    )
    assert collect_sorted_rows(find_repeated_spans(docs_df, window=2)) == [
        (1, 1, 4),
        (2, 0, 3),
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(docs_df, window=2).select("doc_id", "text")
    ) == [(1, " keep\n\nthis \n"), (2, "")]


def test_removes_spans_without_reshuffling_texts(spark):
    rows = [(doc_id, generate_text(doc_id % 9, 40)) for doc_id in range(10)]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_repeated_spans(
            create_documents_df(spark, rows).localCheckpoint()
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(cleaned_df)
        assert_same_rows(
            summarize_rows(cleaned_df.collect()), deduplicate_by_brute_force(rows, 35)
        )


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_repeated_spans(create_documents_df(spark, []), window=1)


def test_substring_dedup_plan(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_same_table(
        plans.substring_dedup(spark, data_dir).toArrow(),
        run_sql(plans_sql.SUBSTRING_DEDUP_SQL, data_dir),
    )
