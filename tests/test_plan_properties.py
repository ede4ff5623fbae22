"""Tests for properties shared across plans: empty input handling, efficient scans and safe join strategies."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyloom.operators.ranking import with_position
from tallyloom.plans import evaluation, faces, graph
from tallyloom.plans.catalog import all_plans
from tallyloom.runtime.parallel import run_concurrently
from tallyloom.runtime.small import collect_bounded
from tallyloom.runtime.storage import (
    CHECKPOINT_DIR,
    materialize,
    materialize_with_totals,
    release,
    get_checkpoint_dir,
)
from tests.awkward import build_edge_case_tables
from tests.support import (
    get_physical_plan,
    capture_write_plans,
    collect_sorted_rows,
    run_plans_concurrently,
    write_tables,
)

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "graph_summary": [(0, 0, 0, 0)],
    "degree_quantile_approx": [(0, None, 0)],
    "triangle_count_approx": [(0,)],
    "face_targeted_attack_job": [(0, 0, 0.0)],
    "split_files_load": [("all", 0, 0, [], [])],
    "review_vocabulary": [(0, "<unk>", 0)],
    "sentence_vocabulary": [(0, "<PAD>", 0), (1, "<UNK>", 0)],
    "class_weights": [(emotion, 0, None) for emotion in range(7)],
    "class_distribution": sorted(
        (split, name, 0, None) for split in ("train", "test") for name in faces.EMOTIONS
    ),
}


@pytest.mark.parametrize("plan", all_plans().values(), ids=all_plans())
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, tmp_path_factory):
        reference_tables = ("word_pieces", "head_weights")
        tables = {
            name: rows if name in reference_tables else []
            for name, rows in build_edge_case_tables().items()
        }
        data_dir = write_tables(tmp_path_factory.mktemp("empty"), **tables)

        def run_plan(plan):
            result_df = plan(spark, data_dir)
            return get_physical_plan(result_df), collect_sorted_rows(result_df)

        return run_plans_concurrently(request, run_plan)

    def test_rows_and_plan_shape(self, outcomes, plan):
        physical_plan, rows = outcomes[plan].result()
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", physical_plan
        )
        assert rows == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(plan.__name__, [])


@pytest.mark.parametrize(
    ("plan", "pushed", "unread"),
    [
        (evaluation.model_metrics, "EqualTo(attack,none)", "heatmap"),
        (evaluation.confusion_matrix, "EqualTo(attack,none)", "heatmap"),
        (evaluation.best_epochs, "EqualTo(split,valid)", "logged_at"),
        (graph.heavy_triangles, "IsNotNull(u)", "seen_at"),
        (faces.class_weights, "EqualNullSafe(usage,Training)", "row_id"),
    ],
)
def test_input_is_scanned_once_with_filter_pushdown_and_column_pruning(
    spark, awkward_dir, monkeypatch, plan, pushed, unread
):
    physical_plans = capture_write_plans(monkeypatch)
    physical_plans.append(get_physical_plan(plan(spark, awkward_dir)))
    (scan,) = (
        line
        for plan_text in physical_plans
        for line in plan_text.splitlines()
        if awkward_dir in line
    )
    assert pushed in scan and unread not in scan


def test_pixels_are_parsed_once_for_filter_and_projection(spark, awkward_dir):
    assert (
        get_physical_plan(faces.face_rejects(spark, awkward_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    external_df = spark.read.parquet(str(tmp_path / "mine"))
    materialized_df = materialize(spark.range(3))
    data_file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
    release(external_df, materialized_df.filter("id > 0"))
    assert external_df.count() == 3 and data_file.exists()
    release(materialized_df, materialized_df)
    assert not data_file.parent.exists()


def test_task_retry_does_not_affect_totals_or_row_numbers(spark, as_if_large):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    flaky_df = spark.range(0, 50, 1, 2).mapInArrow(fail_on_first_attempt, "id bigint")
    materialized_df, totals = materialize_with_totals(flaky_df, rows=F.count("*"))
    assert materialized_df.count() == totals["rows"] == 50
    assert collect_sorted_rows(with_position(flaky_df, ["id"])) == [
        (n, n) for n in range(50)
    ]


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(spark)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert collect_bounded(spark.range(3), 3, "ids").num_rows == 3
    with pytest.raises(ValueError, match="at most 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
