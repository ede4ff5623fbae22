import pytest
from pyspark.sql import functions as F

from tallyloom.llm import jaccard, mixing, substrings
from tallyloom.llm.census import with_corpus_counts
from tallyloom.llm.identity import with_row_identity
from tallyloom.llm.neighbours import build_index
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_same_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

DUPLICATE_ROWS = [(7, generate_text("again", 40))] * 200 + [(None, "no id")] * 100
DUPLICATE_KEY_ROWS = [(7, "other"), (7, None), (None, None), (None, "")]
UNIQUE_ROWS = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(100, 200)]
ROWS = DUPLICATE_ROWS + DUPLICATE_KEY_ROWS + UNIQUE_ROWS


def test_duplicates_are_numbered_regardless_of_partitioning(spark, at_any_scale):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ROWS), "count", "first", "who_copy", "who_digest"
    )
    identified_df = with_row_identity(docs_df, "who", "doc_id", "text")
    result = identified_df.collect()
    assert identified_df.columns == [*docs_df.columns, "who"]
    assert_conflicting_columns_preserved(result)
    assert len({row.who for row in result}) == len(ROWS)
    expected = [(*row, ROWS[:i].count(row)) for i, row in enumerate(ROWS)]
    assert_same_rows(((row.who.id, row.text, row.who.copy) for row in result), expected)
    assert_same_rows(
        with_row_identity(docs_df.repartition(5), "who", "doc_id", "text").collect(),
        result,
    )


@pytest.mark.parametrize("size", [0, 50])
def test_rows_with_unique_keys_are_not_shuffled(spark, size):
    identified_df = with_row_identity(spark.range(size), "who", "id", "id")
    assert "Exchange" not in get_physical_plan(identified_df)
    assert [tuple(row.who) for row in identified_df.collect()] == [
        (key, 0, 0) for key in range(size)
    ]


@pytest.mark.parametrize(
    ("module", "operator"),
    [(jaccard, jaccard.jaccard_join), (substrings, substrings.remove_repeated_spans)],
)
def test_duplicate_rows_get_distinct_keys_for_corpus_counts(
    spark, monkeypatch, module, operator
):
    max_rows_per_key = []

    def corpus_counts_spy(docs_df, *args):
        max_rows_per_key.append(
            docs_df.groupBy("key").count().agg(F.max("count")).first()[0]
        )
        return with_corpus_counts(docs_df, *args)

    monkeypatch.setattr(module, "with_corpus_counts", corpus_counts_spy)
    assert operator(create_documents_df(spark, ROWS)).count() == len(ROWS)
    assert max_rows_per_key == [1]


def test_duplicate_rows_do_not_skew_mixture_blocks(spark, monkeypatch):
    max_shares = []
    original_schedule = mixing._schedule

    def schedule_spy(cells_df, seed):
        max_shares.append(cells_df.agg(F.max("size") / F.sum("size")).first()[0])
        return original_schedule(cells_df, seed)

    monkeypatch.setattr(mixing, "_schedule", schedule_spy)
    assert (
        mixing.mix_sources(
            create_documents_df(spark, DUPLICATE_ROWS + UNIQUE_ROWS)
        ).count()
        == 400
    )
    assert max_shares[0] < 0.12


def test_duplicate_rows_do_not_skew_index_shards(spark):
    rows = [(7, [1.0, 2.0])] * 200 + [
        (vec_id, [float(vec_id), 1.0]) for vec_id in range(100, 300)
    ]
    index = build_index(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>"),
        tile_values=80,
    )
    shard_sizes = [len(shard.ids) for shard in index.frame.collect()]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 80
