"""CLI for the corpus operators: ``python -m tallyloom.llm <command> <data_dir> <output>``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.cli import main
from tallyloom.llm import plans
from tallyloom.runtime.paths import check_paths

PIPELINES = (
    plans.token_counts,
    plans.byte_bpe_round_trip,
    plans.quality_verdicts,
    plans.source_mixture,
    plans.toxicity_scores,
    plans.jaccard_components,
    plans.language_model_scores,
    plans.license_scan,
    plans.substring_dedup,
    plans.nearest_neighbours,
)


def as_command(
    pipeline: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, str, str], DataFrame]:
    """Wrap ``pipeline`` in a job that writes its result as Parquet, preserving its name and docstring."""

    def job(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
        check_paths(spark, [data_dir], output)
        pipeline(spark, data_dir).write.parquet(output)
        return spark.read.parquet(output)

    job.__name__, job.__doc__ = pipeline.__name__, pipeline.__doc__
    return job


if __name__ == "__main__":
    main(jobs=[as_command(pipeline) for pipeline in PIPELINES])
