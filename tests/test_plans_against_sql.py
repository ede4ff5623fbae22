"""Check every plan that has a SQL equivalent against DuckDB's result on the same input tables."""

from functools import partial

import pytest

from tallyloom.plans import (
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    faces,
    faces_sql,
    graph,
    graph_sql,
    reviews,
    reviews_sql,
    sentences,
    sentences_sql,
    signs,
    signs_sql,
    streams,
    streams_sql,
)
from tallyloom.runtime.settings import overridden
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    run_plans_concurrently,
    run_sql,
)

PLAN_SQL = {
    graph.heavy_triangles_job: graph_sql.TRIANGLES_OF_LOOSE_LINES,
    graph.heavy_triangles_strict_job: graph_sql.TRIANGLES_OF_DELIMITED_LINES,
    graph.heavy_triangles_csv_job: graph_sql.TRIANGLES_OF_WHITESPACE_LINES,
    graph.edge_line_validation: graph_sql.EDGE_LINE_STATUSES,
    graph.canonical_edges: graph_sql.CANONICAL_EDGES,
    graph.symmetric_edges: graph_sql.SYMMETRIC_EDGES,
    graph.node_degrees: graph_sql.NODE_DEGREES,
    graph.degree_ranking: graph_sql.DEGREE_RANKING,
    graph.heavy_edges: graph_sql.HEAVY_EDGES,
    graph.heavy_wedges: graph_sql.HEAVY_WEDGES,
    graph.heavy_two_hop_paths: graph_sql.HEAVY_TWO_HOP_PATHS,
    graph.heavy_triangles: graph_sql.HEAVY_TRIANGLES,
    graph.heavy_triangles_mean_stddev: graph_sql.TRIANGLES_ABOVE_MEAN_DEGREE,
    graph.heavy_triangles_quantile: graph_sql.TRIANGLES_OF_TOP_DECILE,
    graph.graph_summary: graph_sql.GRAPH_SUMMARY,
    graph.triangle_trace: graph_sql.TRIANGLE_TRACE,
    graph.threshold_rule_comparison: graph_sql.THRESHOLD_RULE_COMPARISON,
    graph.node_triangle_counts: graph_sql.NODE_TRIANGLE_COUNTS,
    graph.heavy_triangles_after_merge: graph_sql.TRIANGLE_CHANGES_AFTER_MERGE,
    graph.degree_core: graph_sql.DEGREE_CORE,
    corpus.word_count_job: corpus_sql.WORD_COUNTS,
    corpus.word_cooccurrence_job: corpus_sql.WORD_COOCCURRENCE,
    corpus.line_tokens: corpus_sql.LINE_TOKENS,
    corpus.line_word_pairs: corpus_sql.LINE_WORD_PAIRS,
    corpus.top_words: corpus_sql.TOP_WORDS,
    corpus.top_word_partners: corpus_sql.TOP_WORD_PARTNERS,
    corpus.frequent_pairs_approx: corpus_sql.FREQUENT_PAIRS,
    corpus.corpus_tagging: corpus_sql.TAGGED_CORPUS,
    corpus.json_text_export_job: corpus_sql.RECORD_TEXTS,
    corpus.json_typed_load: corpus_sql.TYPED_POSTS,
    reviews.review_dataset_job: reviews_sql.ENCODED_REVIEWS,
    reviews.review_vocabulary: reviews_sql.REVIEW_VOCABULARY,
    reviews.review_shuffled_batches: reviews_sql.SHUFFLED_BATCHES,
    reviews.split_files_load: reviews_sql.SPLIT_SIZES_AND_LABELS,
    reviews.dataset_preview: reviews_sql.FIRST_REVIEWS,
    sentences.tagging_dataset_job: sentences_sql.WORD_ENCODED_SENTENCES,
    sentences.subword_dataset_job: sentences_sql.SUBWORD_ENCODED_SENTENCES,
    sentences.tagged_text_export: sentences_sql.TAGGED_TEXT,
    sentences.sentence_vocabulary: sentences_sql.WORD_INDEX,
    sentences.tag_indexes: sentences_sql.TAG_INDEXES,
    sentences.tag_distribution: sentences_sql.TAG_DISTRIBUTION,
    sentences.sentence_ordered_batches: sentences_sql.ORDERED_BATCHES,
    sentences.subword_tag_predictions: sentences_sql.SUBWORD_TAG_PREDICTIONS,
    sentences.subword_tag_report: sentences_sql.SUBWORD_TAG_REPORT,
    sentences.decoded_tag_predictions: sentences_sql.DECODED_TAG_PREDICTIONS,
    sentences.logged_tagger_evaluation_job: sentences_sql.LOGGED_TAGGER_METRICS,
    faces.face_ingest_job: faces_sql.INGESTED_FACES,
    faces.face_dataset_job: faces_sql.FACE_TENSORS,
    faces.class_folder_scan: faces_sql.FACE_FILES,
    faces.face_rejects: faces_sql.REJECTED_FACES,
    faces.class_distribution: faces_sql.CLASS_DISTRIBUTION,
    faces.class_weights: faces_sql.CLASS_WEIGHTS,
    faces.first_faces_per_class: faces_sql.FIRST_FACES,
    faces.random_faces_per_class: faces_sql.RANDOM_FACES,
    faces.face_random_flip_cutout: faces_sql.FLIPPED_AND_CROPPED_FACES,
    faces.face_scoring: faces_sql.FACE_SCORES,
    signs.random_sign_classes: signs_sql.FIRST_IMAGES_OF_RANDOM_CLASSES,
    evaluation.class_scores: evaluation_sql.CLASS_SCORES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.model_metrics: evaluation_sql.MODEL_METRICS,
    evaluation.weighted_cross_entropy: evaluation_sql.CROSS_ENTROPY,
    evaluation.correct_class_subset: evaluation_sql.CORRECT_CLASS_SUBSET,
    evaluation.confident_sample_per_class: evaluation_sql.CONFIDENT_SAMPLES,
    evaluation.uncertain_predictions: evaluation_sql.UNCERTAIN_PREDICTIONS,
    evaluation.scaled_heatmaps: evaluation_sql.SCALED_HEATMAPS,
    evaluation.prediction_flips: evaluation_sql.PREDICTION_FLIPS,
    evaluation.robustness_report: evaluation_sql.ROBUSTNESS_REPORT,
    evaluation.targeted_success_rates: evaluation_sql.TARGETED_SUCCESS_RATES,
    evaluation.epoch_history: evaluation_sql.EPOCH_HISTORY,
    evaluation.best_epochs: evaluation_sql.BEST_EPOCHS,
    streams.stream_word_count: corpus_sql.WORD_COUNTS,
    streams.stream_node_degrees: streams_sql.DEGREES_WITH_FIRST_SEEN,
    streams.stream_heavy_triangles: graph_sql.HEAVY_TRIANGLES,
    streams.stream_face_scoring: streams_sql.IMAGE_SCORES,
    streams.stream_epoch_history: evaluation_sql.TIMED_EPOCH_HISTORY,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
}


def both_results(spark, data_dir, plan):
    return plan(spark, data_dir).toArrow(), run_sql(PLAN_SQL[plan], data_dir)


@pytest.mark.parametrize("plan", PLAN_SQL, ids=lambda plan: plan.__name__)
class TestAgainstSql:
    @pytest.fixture(scope="class")
    @staticmethod
    def generated(request, spark, data_root):
        return run_plans_concurrently(
            request, partial(both_results, spark, str(data_root / "sf0.01"))
        )

    @pytest.fixture(scope="class")
    @staticmethod
    def awkward(request, spark, awkward_dir):
        with overridden(spark, LARGE_SCALE_CONF):
            return run_plans_concurrently(
                request, partial(both_results, spark, awkward_dir)
            )

    def test_generated_tables(self, generated, plan):
        actual, expected = generated[plan].result()
        assert expected.num_rows
        assert_same_table(actual, expected)

    def test_edge_case_tables_with_large_scale_config(self, awkward, plan):
        assert_same_table(*awkward[plan].result())
