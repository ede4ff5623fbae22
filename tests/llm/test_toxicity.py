import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import plans, toxicity
from tallyloom.llm.subword_bags import SubwordBags, Weights, train
from tallyloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    save,
    with_conflicting_columns,
    replace_word,
)
from tests.support import collect_by_key, read_table_rows

# Synthetic insults, and misspelled variants that never appear in the training data.
INSULTS = ["blockwhisp", "grumtwerp", "snivwort"]
MISSPELLINGS = ["blokwhisp", "GRUMTWERPS!", "snivvwort"]
NUM_BUCKETS = 2**19


def generate_labelled_texts(count, insults, start=0):
    texts = [generate_text(seed, 30) for seed in range(start, start + count)]
    for i in range(0, count, 3):
        texts[i] = replace_word(texts[i], i % 30, insults[i // 3 % len(insults)])
    return texts, np.arange(count) % 3 == 0


@pytest.fixture(scope="module")
def weights():
    texts, is_toxic = generate_labelled_texts(300, INSULTS)
    return train(
        pa.array(texts),
        is_toxic.astype(int),
        NUM_BUCKETS,
        dimensions=4,
        steps=60,
        seed=1,
    )


def test_classifies_unseen_texts(weights):
    texts, is_toxic = generate_labelled_texts(150, INSULTS, start=1000)
    assert np.array_equal(
        SubwordBags(pa.array(texts), NUM_BUCKETS).probabilities(weights) >= 0.5,
        is_toxic,
    )


def test_classifies_misspelled_insults_as_toxic(weights):
    texts = [
        replace_word(generate_text(1000, 10), 4, word)
        for word in [*MISSPELLINGS, "harmless"]
    ]
    scores = SubwordBags(pa.array(texts), NUM_BUCKETS).probabilities(weights)
    assert (scores >= 0.5).tolist() == [True, True, True, False]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    bags = SubwordBags(pa.array(["one two two", "", "é three"]), 16)
    initial_weights = Weights(
        rng.normal(size=(16, 3)), rng.normal(size=(2, 3)), rng.normal(size=2)
    )

    def compute_loss(weights):
        return -np.log(np.abs(1 - labels - bags.probabilities(weights))).mean()

    for name, gradient in bags.gradients(initial_weights, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_weights = initial_weights._replace(
            **{name: getattr(initial_weights, name) + delta}
        )
        assert compute_loss(perturbed_weights) - compute_loss(
            initial_weights
        ) == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_scores_edge_cases_and_long_texts_without_truncation(spark, weights):
    text_with_toxic_suffix = generate_text(5, 5000) + " grumtwerp" * 400
    rows = make_edge_case_rows(text_with_toxic_suffix)
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "score")
    scored_rows = score_toxicity(docs_df, weights).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.text for row in scored_rows if row.score >= 0.5] == [
        text_with_toxic_suffix
    ]
    non_toxic_rows = drop_toxic(docs_df, weights).collect()
    assert_conflicting_columns_preserved(non_toxic_rows)
    assert len(non_toxic_rows) == len(rows) - 1 and {
        row.score for row in non_toxic_rows
    } == {"mine"}


def test_training_sample_is_bounded_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, labels, *_: dict(zip(texts.to_pylist(), labels, strict=True)),
    )
    rows = [
        *enumerate(
            ["copy"] * 50
            + [f"text {number}" for number in range(50)]
            + ["x" * 99, None]
        ),
        (None, "lost"),
    ]
    labels = [(doc_id, None, int(doc_id >= 49)) for doc_id in range(101)] + [
        (101, 1, None),
        (None, 1, 0),
        (60, 1, 1),
    ]
    docs_df, labels = with_conflicting_columns(
        create_documents_df(spark, rows)
    ), create_local_df(spark, labels, LABELS_SCHEMA)
    sample = fit_toxicity(docs_df, labels, sample_bytes=100)
    assert (
        sample.pop("copy") == 0
        and set(sample.values()) == {1}
        and 43 < len("".join(sample)) <= 50
    )
    assert len(fit_toxicity(docs_df, labels, sample_rows=8)) == 1 + 4


def test_model_trained_without_labels_drops_no_documents(spark):
    weights = fit_toxicity(
        create_documents_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, []), weights).collect() == []
    assert (
        drop_toxic(
            create_documents_df(spark, [(1, "grumtwerp"), (2, None)]), weights
        ).count()
        == 2
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(60)]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{doc_id} " + "grumtwerp" * is_held_out)
            for doc_id, is_held_out in enumerate(held_out_mask)
        ],
    )
    labels_df = create_local_df(
        spark,
        [
            (doc_id, 1, int(is_held_out))
            for doc_id, is_held_out in enumerate(held_out_mask)
        ],
        LABELS_SCHEMA,
    )
    scores_by_id = collect_by_key(
        plans.toxicity_scores(
            spark, save(tmp_path, documents=docs_df, labels=labels_df)
        )
    )
    assert [
        (scores_by_id[doc_id]["held_out"], scores_by_id[doc_id]["predicted"])
        for doc_id in range(60)
    ] == [(is_held_out, 0) for is_held_out in held_out_mask]


def test_plan_meets_held_out_accuracy_and_recall_thresholds(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores_by_id = collect_by_key(plans.toxicity_scores(spark, data_dir))
    labelled_scores = [
        (label["toxic"], scores_by_id[label["doc_id"]])
        for label in read_table_rows(data_dir, "labels")
    ]
    y_true, y_pred = np.array(
        [
            (is_toxic, row["predicted"])
            for is_toxic, row in labelled_scores
            if row["held_out"]
        ]
    ).T
    assert (y_true == y_pred).mean() > 0.97 and y_pred[y_true == 1].mean() > 0.8
