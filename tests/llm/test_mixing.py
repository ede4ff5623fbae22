import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import plans
from tallyloom.llm.mixing import mix_sources, source_weights
from tallyloom.runtime.settings import overridden
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, read_table_rows

SIZES = [90_000, 6_000, 2_000, 2_000]


def weights(spark, entropy, max_epochs, budget=None):
    sources_df = create_local_df(spark, [(size,) for size in SIZES], "tokens bigint")
    return source_weights(sources_df, entropy, max_epochs, budget).collect()


def test_exponent_achieves_target_entropy(spark):
    rows = weights(spark, entropy=0.8, max_epochs=100)
    raw_weights = [size ** rows[0].exponent for size in SIZES]
    assert [row.weight for row in rows] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )
    assert -sum(
        row.weight * math.log(row.weight, len(rows)) for row in rows
    ) == pytest.approx(0.8)
    assert 0 <= sum(SIZES) - sum(row.quota for row in rows) < len(rows)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert (
        max(row.quota / row.tokens for row in weights(spark, entropy=1, max_epochs=3))
        == 3
    )


def test_corpus_above_target_entropy_keeps_source_proportions(spark):
    assert [row.quota for row in weights(spark, entropy=0.1, max_epochs=1)] == SIZES


def test_rejects_infeasible_budget(spark):
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, entropy=1, max_epochs=2, budget=200_001)


def test_quotas_are_filled_epoch_by_epoch_regardless_of_partitioning(spark):
    sources = ["hot"] * 400 + ["small"] * 60 + [None] * 40
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    samples = mix_sources(
        create_documents_df(spark, rows), entropy=0.9, max_epochs=4
    ).collect()
    budget = sum(len(split_words(row[1])) for row in rows)
    for source in set(sources):
        source_samples = sorted(
            (sample for sample in samples if sample.source == source),
            key=lambda sample: sample.position,
        )
        quota = math.floor(source_samples[0].source_weight * budget)
        cumulative_tokens = 0
        for sample in source_samples:
            assert sample.position == pytest.approx(cumulative_tokens / quota)
            cumulative_tokens += sample.n_tokens
        assert quota - 9 < cumulative_tokens <= quota
        counts_by_doc_id = Counter(sample.doc_id for sample in source_samples)
        sample_counts = [counts_by_doc_id[row[0]] for row in rows if row[3] == source]
        assert max(sample_counts) - min(sample_counts) <= 1
    null_source_samples = sorted(
        (sample.position, sample.epoch, sample.doc_id)
        for sample in samples
        if sample.source is None
    )
    first_epoch_ids, second_epoch_ids = (
        [doc_id for _, epoch, doc_id in null_source_samples if epoch == target_epoch]
        for target_epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )

    with overridden(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            mix_sources(
                create_documents_df(spark, rows[::-1]), entropy=0.9, max_epochs=4
            ).collect(),
            samples,
        )


def test_single_source_samples_each_non_blank_row_once(spark, as_if_large):
    rows = make_edge_case_rows(*["tie"] * 150)
    samples = mix_sources(
        with_conflicting_columns(create_documents_df(spark, rows), "epoch")
    ).collect()
    assert_conflicting_columns_preserved(samples)
    expected = [
        (doc_id, len(split_words(text)), 0)
        for doc_id, text in rows
        if split_words(text)
    ]
    assert_same_rows(
        ((sample.doc_id, sample.n_tokens, sample.epoch) for sample in samples), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "no tokens are known")]])
def test_empty_input_or_null_token_counts_return_no_rows(spark, rows):
    assert (
        mix_sources(create_documents_df(spark, rows), tokens=F.lit(None)).collect()
        == []
    )


def test_source_mixture_plan(spark, data_root):
    data_dir = data_root / "sf0.001"
    samples = plans.source_mixture(spark, data_dir).collect()
    corpus_tokens = sum(
        len(split_words(doc["text"])) for doc in read_table_rows(data_dir, "documents")
    )
    assert (
        0.85 * corpus_tokens
        < sum(sample.n_tokens for sample in samples)
        <= corpus_tokens
    )
    assert max(Counter(sample.doc_id for sample in samples).values()) == 2
