"""Test that training jobs meet a minimum held-out accuracy and predict every valid row of the edge-case tables."""

import json
import random
from collections import Counter

import pytest

from tallyloom.jobs import faces as face_jobs
from tallyloom.jobs import reviews as review_jobs
from tallyloom.jobs import signs as sign_jobs
from tallyloom.jobs import tagging as tagging_jobs
from tallyloom.models.store import load_network
from tallyloom.plans import faces, reviews, sentences, signs
from tallyloom.plans.corpus_sql import TAGGED_CORPUS
from tallyloom.plans.reviews_sql import ENCODED_REVIEWS
from tallyloom.plans.sentences_sql import SUBWORD_TAG_PREDICTIONS
from tallyloom.sources.tables import table_path
from tests import brute_force
from tests.awkward import TAGS
from tests.support import (
    assert_same_table,
    collect_by_key,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

REVIEW_CORRECT_EXPR = "IF(new_split = 'test', label = pred, NULL)"
# Each case: (job, scale factor, input tables, SQL predicate for a correct held-out prediction, minimum accuracy).
TRAINING_JOBS = [
    (
        review_jobs.train_sentiment,
        "sf0.1",
        ["film_reviews", "word_pieces"],
        REVIEW_CORRECT_EXPR,
        0.85,
    ),
    (
        tagging_jobs.train_word_tagger,
        "sf0.01",
        ["tagged_sentences"],
        "true_tag = pred_tag",
        0.9,
    ),
    (
        tagging_jobs.train_subword_tagger,
        "sf0.01",
        ["tagged_sentences", "word_pieces"],
        "true_tag = pred_tag",
        0.8,
    ),
    (face_jobs.train_emotions, "sf0.1", ["face_rows"], "emotion = pred_by_loss", 0.85),
    (sign_jobs.train_signs, "sf0.1", ["sign_images"], "label = pred", 0.85),
    (sign_jobs.train_sign_head, "sf0.1", ["sign_images"], "label = pred", 0.7),
]


@pytest.mark.parametrize("case", TRAINING_JOBS, ids=lambda case: case[0].__name__)
def test_held_out_accuracy_and_reports(spark, data_root, tmp_path, case):
    job, scale, tables, correct_expr, min_accuracy = case
    predictions_df = job(
        spark,
        *(table_path(data_root / scale, table) for table in tables),
        str(tmp_path / "out"),
    )
    accuracy = predictions_df.selectExpr(f"avg(int({correct_expr}))").first()[0]
    assert accuracy >= min_accuracy

    metrics, history = (
        [json.loads(line) for line in read_output_lines(tmp_path / "out" / name)]
        for name in ("metrics", "history")
    )
    assert {row["averaging"] for row in metrics} == {"macro", "weighted"}
    assert pytest.approx(accuracy) in [row["accuracy"] for row in metrics]
    assert min(row["accuracy"] for row in metrics) >= min_accuracy
    for split in ("train", "valid"):
        losses = [row["loss"] for row in history if row["split"] == split]
        assert losses[-1] < losses[0]


def test_sentiment_predicts_every_valid_review(spark, awkward_dir):
    predictions_df = reviews.review_sentiment_job(spark, awkward_dir)
    assert_same_table(
        predictions_df.drop("pred").toArrow(),
        run_sql(ENCODED_REVIEWS, awkward_dir).drop(["token_ids"]),
    )
    assert {row.pred for row in predictions_df.collect()} <= {0, 1}


def test_word_tagger_tags_unknown_words_and_keeps_unknown_tags(
    spark, awkward_dir, as_if_large
):
    predictions = collect_sorted_rows(sentences.word_tagger_job(spark, awkward_dir))
    assert [row[:4] for row in predictions] == sorted(
        (sentence["sentence_id"], pos, token, tag)
        for sentence in read_table_rows(awkward_dir, "tagged_sentences")
        for pos, token, tag in zip(range(64), sentence["tokens"], sentence["tags"])
        if sentence["split"] == "test"
    )
    assert {row[4] for row in predictions} <= set(TAGS)


def test_word_tagger_is_accurate_across_vocabulary_ranks(spark, tmp_path):
    tags = random.Random(0).choices(TAGS, k=40_000)
    examples = [
        ([f"w{rank}_same" for rank in range(i, i + 50)], tags[i : i + 50])
        for i in range(0, len(tags), 50)
    ]
    rows = [
        (sentence_id, "test", words[::-1], tags[::-1])
        for sentence_id, (words, tags) in enumerate(examples)
    ]
    for seed in range(3):
        permutation = random.Random(seed).sample(range(50), 50)
        for example in examples:
            rows.append(
                (
                    len(rows),
                    "train",
                    *([sequence[i] for i in permutation] for sequence in example),
                )
            )
    sentences_path = table_path(
        write_tables(tmp_path, tagged_sentences=rows), "tagged_sentences"
    )
    predictions = tagging_jobs.train_word_tagger(
        spark, sentences_path, str(tmp_path / "out")
    ).collect()
    correct_by_bucket = Counter(
        row.sentence_id // 100 for row in predictions if row.pred_tag == row.true_tag
    )
    assert len(correct_by_bucket) == 8 and min(correct_by_bucket.values()) > 0.9 * 5000


def test_reloaded_word_tagger_reproduces_predictions_without_truncation(
    spark, awkward_dir, tmp_path
):
    model_dir = str(tmp_path / "trained")
    predictions_df = tagging_jobs.train_word_tagger(
        spark, table_path(awkward_dir, "tagged_sentences"), model_dir
    )
    tokens_by_id = {
        row["sentence_id"]: row["tokens"]
        for row in read_table_rows(awkward_dir, "tagged_sentences")
    }
    data_dir = write_tables(
        tmp_path,
        text_lines=[(key, " ".join(tokens)) for key, tokens in tokens_by_id.items()],
    )
    tagged = collect_by_key(
        tagging_jobs.tag_lines(
            spark, table_path(data_dir, "text_lines"), model_dir, str(tmp_path / "out")
        )
    )
    comparable = [
        row
        for row in predictions_df.collect()
        if tagged[row.sentence_id]["tokens"] == tokens_by_id[row.sentence_id]
    ]
    assert comparable and all(
        tagged[row.sentence_id]["tags"][row.pos] == row.pred_tag for row in comparable
    )
    assert max(len(row["tags"]) for row in tagged.values()) > 64


def test_word_tagger_tags_every_token_of_raw_lines(spark, awkward_dir):
    tagged_df = sentences.word_tagger_scoring_job(spark, awkward_dir)
    assert_same_table(
        tagged_df.drop("tags").toArrow(),
        run_sql(TAGGED_CORPUS, awkward_dir).drop(["tags"]),
    )
    assert all(
        len(row.tags) == len(row.tokens) and set(row.tags) <= set(TAGS)
        for row in tagged_df.collect()
    )


def test_reloaded_sentiment_model_reproduces_predictions(spark, data_root, tmp_path):
    reviews_path, pieces_path = (
        table_path(data_root / "sf0.01", name)
        for name in ("film_reviews", "word_pieces")
    )
    model_dir = str(tmp_path / "trained")
    predictions_df = review_jobs.train_sentiment(
        spark, reviews_path, pieces_path, model_dir, length=20, hash_width=999
    )
    scored = collect_by_key(
        review_jobs.score_reviews(spark, reviews_path, model_dir, str(tmp_path / "out"))
    )
    assert all(
        scored[row.review_id]["pred"] == row.pred for row in predictions_df.collect()
    )


def test_review_scoring_covers_all_non_null_texts_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    source = read_table_rows(awkward_dir, "film_reviews")
    scored = collect_sorted_rows(reviews.review_scoring_job(spark, awkward_dir))
    assert [row[:2] for row in scored] == sorted(
        (r["review_id"], r["split"]) for r in source if r["text"] is not None
    )
    assert all(
        pred in (0, 1) and 0.5 <= confidence <= 1 for *_, pred, confidence in scored
    )
    relabelled = [
        (*(row if row["split"] == "train" else row | {"label": 1}).values(),)
        for row in source
    ]
    pieces = [
        tuple(row.values()) for row in read_table_rows(awkward_dir, "word_pieces")
    ]
    rescored_df = reviews.review_scoring_job(
        spark, write_tables(tmp_path, film_reviews=relabelled, word_pieces=pieces)
    )
    assert [row[3] for row in collect_sorted_rows(rescored_df)] == pytest.approx(
        [row[3] for row in scored]
    )


def test_subword_tagger_predicts_one_known_tag_per_distinct_piece(
    spark, awkward_dir, as_if_large
):
    predictions_df = sentences.subword_tagger_job(spark, awkward_dir)
    compared_columns = ["sentence_id", "pos", "true_tag"]
    expected = run_sql(SUBWORD_TAG_PREDICTIONS, awkward_dir)
    assert_same_table(
        predictions_df.select(compared_columns).toArrow(),
        expected.select(compared_columns),
    )
    piece_tags = collect_sorted_rows(
        predictions_df.select("piece", "pred_tag").distinct()
    )
    assert len(piece_tags) == len(dict(piece_tags))
    assert set(dict(piece_tags).values()) <= set(TAGS)


def test_emotion_training_handles_missing_classes(spark, awkward_dir):
    predictions = collect_sorted_rows(faces.face_emotion_job(spark, awkward_dir))
    test_faces = [
        face
        for face in brute_force.load_faces(awkward_dir)
        if face["usage"] != "Training"
    ]
    assert [row[:2] for row in predictions] == sorted(
        (face["row_id"], face["emotion"]) for face in test_faces
    )
    assert {pred for row in predictions for pred in row[2:]} <= set(range(7))


def test_reloaded_sign_model_reproduces_predictions_from_full_images(
    spark, awkward_dir, tmp_path
):
    predictions_df = sign_jobs.train_signs(
        spark, table_path(awkward_dir, "sign_images"), str(tmp_path / "out"), epochs=2
    )
    scored = collect_by_key(
        signs.sign_scoring(
            spark,
            awkward_dir,
            load_network(spark, str(tmp_path / "out/model"), "signs"),
        )
    )
    for image_id, _, *expected in predictions_df.collect():
        assert [
            scored[image_id]["pred"],
            scored[image_id]["confidence"],
        ] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("plan", [signs.sign_classifier_job, signs.sign_transfer_job])
def test_sign_models_predict_every_valid_test_image(spark, awkward_dir, plan):
    predictions = collect_sorted_rows(plan(spark, awkward_dir))
    test_images = [
        image
        for image in brute_force.load_sign_images(awkward_dir)
        if image["split"] == "test" and image["label"] in range(43)
    ]
    assert [row[:2] for row in predictions] == sorted(
        (image["image_id"], image["label"]) for image in test_images
    )
    assert {row[2] for row in predictions} <= set(range(43))
