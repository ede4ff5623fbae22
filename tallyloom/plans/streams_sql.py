"""DuckDB SQL for the final results of :mod:`tallyloom.plans.streams` that have no batch plan equivalent."""

from tallyloom.plans.evaluation_sql import OUTPUTS
from tallyloom.plans.faces_sql import SCORED_IMAGES

DEGREES_WITH_FIRST_SEEN = """
SELECT node, count(DISTINCT neighbour) AS degree, min(seen_at) AS first_seen
FROM (SELECT unnest([u, v]) AS node, unnest([v, u]) AS neighbour, seen_at FROM edge_pairs WHERE u <> v)
GROUP BY node"""

IMAGE_SCORES = f"{SCORED_IMAGES} SELECT * FROM scored"

DAILY_ACCURACY = f"""{OUTPUTS}
SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS day, count(*) AS n, avg((pred = label)::INT) AS accuracy
FROM unperturbed WHERE scored_at IS NOT NULL GROUP BY ALL"""
