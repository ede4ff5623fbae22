"""Shared helpers for writing training artifacts: models, checkpoints, history and evaluation reports."""

from collections.abc import Iterable, Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame

from tallyloom.jobs.output import JobOutput
from tallyloom.models.network import Network
from tallyloom.models.store import load_network, save_network
from tallyloom.models.training import Epoch, SplitMetrics, history_table
from tallyloom.operators.metrics import averaged_metrics, classification_report
from tallyloom.runtime.parallel import run_concurrently


def write_model(out: JobOutput, history: Sequence[Epoch], model_name: str) -> Network:
    """Write the ``history`` of a training run and its final ``model``, and return that model."""
    out.report("history", history_table(out.spark, history))
    out.start(
        save_network, out.spark, history[-1].network, out.path("model"), model_name
    )
    return history[-1].network


def keep_best_checkpoints(
    out: JobOutput, epochs: Iterable[Epoch], model_name: str
) -> dict[str, Network]:
    """Save a checkpoint whenever validation loss or accuracy strictly improves, tracking each separately.

    Also writes ``history``. Returns the best 'by_loss' and 'by_accuracy' checkpoints, reloaded from storage.
    """
    history, best_scores, checkpoints = [], {}, {}
    for epoch in epochs:
        history.append(epoch)
        val_metrics = epoch.fits.get("valid", SplitMetrics(None, 0))
        for criterion, score in {
            "by_loss": -(val_metrics.loss or 0),
            "by_accuracy": val_metrics.accuracy,
        }.items():
            if criterion not in best_scores or score > best_scores[criterion]:
                best_scores[criterion] = score
                path = out.path(f"checkpoints/{criterion}/epoch_{epoch.number}")
                checkpoints[criterion] = path, out.start(
                    save_network, out.spark, epoch.network, path, model_name
                )
    out.report("history", history_table(out.spark, history))

    def load_checkpoint(path: str, save_future: Future) -> Network:
        save_future.result()
        return load_network(out.spark, path, model_name)

    return dict(
        zip(
            checkpoints,
            run_concurrently(
                out.spark,
                *(
                    partial(load_checkpoint, *checkpoint)
                    for checkpoint in checkpoints.values()
                ),
            ),
            strict=True,
        )
    )


def write_test_reports(
    out: JobOutput,
    predictions_df: DataFrame,
    label_col: str = "label",
    pred_col: str = "pred",
) -> None:
    """Write the averaged ``metrics`` and the ``class_report`` for held-out predictions."""
    eval_df = predictions_df.select(label_col, pred_col).toDF("label", "pred")
    out.report("metrics", averaged_metrics(eval_df))
    out.report("class_report", classification_report(eval_df))
