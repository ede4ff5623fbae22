"""Save and load networks as a table with one row per unit: ``model, depth, class_no, class_name, weights, bias``.

``depth`` counts layers back from the output, so a linear model has only depth 0 rows, one per class.
"""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyloom.models.network import Network
from tallyloom.runtime.small import collect_bounded, create_local_df
from tallyloom.sources.tables import SCHEMAS, read_with_schema

MAX_UNITS = 10_000


def save_network(spark: SparkSession, network: Network, path: str, name: str) -> None:
    """Write ``network`` to ``path`` as Parquet under the model name ``name``."""
    rows = [
        (
            name,
            depth,
            unit,
            None if depth else network.class_names[unit],
            weights[:, unit],
            bias,
        )
        for depth, (weights, biases) in enumerate(reversed(network.layers()))
        for unit, bias in enumerate(biases)
    ]
    create_local_df(spark, rows, SCHEMAS["head_weights"]).coalesce(1).write.parquet(
        path
    )


def load_network(spark: SparkSession, path: str, name: str) -> Network:
    """Load the model ``name`` from the table at ``path``."""
    model_df = (
        read_with_schema(spark, path, "head_weights")
        .filter(F.col("model") == name)
        .fillna({"depth": 0})
    )
    units = collect_bounded(model_df, MAX_UNITS, "units in a saved model").sort_by(
        "class_no"
    )
    if not units.num_rows:
        raise ValueError(f"no model named '{name}' at {path}")
    depths = sorted(units["depth"].unique().to_pylist(), reverse=True)
    layers = [units.filter(pc.field("depth") == depth) for depth in depths]
    weights = [np.stack(layer["weights"].to_numpy(), axis=1) for layer in layers]
    parameters = [
        np.append(matrix, layer["bias"])
        for matrix, layer in zip(weights, layers, strict=True)
    ]
    sizes = (len(weights[0]), *(layer.num_rows for layer in layers))
    return Network(
        sizes, np.concatenate(parameters), layers[-1]["class_name"].to_pylist()
    )
