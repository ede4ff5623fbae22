"""Command-line interface: ``python -m tallyloom <command> <paths> [options]``.

Each command maps to a job function. Required parameters become positional arguments and the rest become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import (
    corpus,
    edge_merge,
    faces,
    image_trees,
    json_records,
    reviews,
    signs,
    tagging,
    triangles,
)
from tallyloom.plans.catalog import all_plans
from tallyloom.runtime.paths import check_paths
from tallyloom.runtime.session import build_session
from tallyloom.streaming import aggregates
from tallyloom.streaming.faces import track_face_scores
from tallyloom.streaming.triangles import track_heavy_triangles


def run_plan(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named analysis on a directory of Parquet tables, and optionally write the result as Parquet."""
    plans = all_plans()
    if name not in plans:
        raise ValueError(f"no plan '{name}'; run-plan --help lists them")
    check_paths(spark, [data_dir], output)
    result_df = plans[name](spark, data_dir)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


COMMANDS = (
    triangles.list_triangles,
    triangles.list_triangles_strict,
    triangles.list_triangles_csv,
    edge_merge.merge_links,
    corpus.count_words,
    corpus.count_word_pairs,
    json_records.describe_json,
    json_records.export_json_field,
    json_records.load_json,
    reviews.prepare_reviews,
    reviews.train_sentiment,
    reviews.score_reviews,
    tagging.prepare_word_tagging,
    tagging.prepare_subword_tagging,
    tagging.train_word_tagger,
    tagging.train_subword_tagger,
    tagging.tag_lines,
    tagging.decode_tagger_logs,
    tagging.evaluate_tagger_logs,
    faces.ingest_faces,
    faces.export_face_files,
    faces.prepare_faces,
    faces.train_emotions,
    faces.fit_emotion_head,
    faces.transfer_emotions,
    faces.attack_emotions,
    signs.export_sign_files,
    image_trees.prepare_image_tree,
    signs.prepare_signs,
    signs.train_signs,
    signs.train_sign_head,
    signs.explain_signs,
    signs.attack_signs,
    aggregates.track_word_counts,
    aggregates.track_node_degrees,
    aggregates.track_epoch_history,
    aggregates.track_daily_accuracy,
    track_heavy_triangles,
    track_face_scores,
    run_plan,
)


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable[..., DataFrame]] = COMMANDS,
) -> None:
    """Run one of ``jobs`` as a command and print the first rows of its result."""
    parser = argparse.ArgumentParser(prog="tallyloom", description="Run a Spark job.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        _add_command(subparsers.add_parser, job)
    args = vars(parser.parse_args(argv))
    job, num_rows = args.pop("job"), args.pop("show")
    try:
        result_df = job(build_session(f"tallyloom {job.__name__}"), **args)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        parser.error(str(exc))
    if num_rows:
        result_df.show(num_rows)


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job).replace("``", "'")
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = add_parser(
        job.__name__.replace("_", "-"), help=summary, description=description
    )
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.set_defaults(job=job)
    if job is run_plan:
        subparser.epilog = "\n".join(
            [
                "plans:",
                *(f"  {name}: {plan.__doc__}" for name, plan in all_plans().items()),
            ]
        )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif default is False:
            subparser.add_argument(option, action="store_true")
        else:
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: 20",
    )
