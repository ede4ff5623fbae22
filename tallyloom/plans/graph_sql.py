"""DuckDB SQL equivalents of the plans in :mod:`tallyloom.plans.graph`."""

_FLOOR_SQRT = "(SELECT floor(sqrt(count(*))) FROM edges)"
_SQRT = "(SELECT sqrt(count(*)) FROM edges)"
_MEAN_STDDEV = "(SELECT floor(avg(degree) + stddev_samp(degree)) FROM degrees)"
_QUANTILE = """(
    SELECT min(degree)
    FROM (SELECT degree, count(*) OVER (ORDER BY degree) AS reached, count(*) OVER () AS nodes FROM degrees)
    WHERE 10 * reached >= 9 * nodes)"""


def _graph_ctes(
    relation: str = "edge_pairs", heavy: str = f"degree >= {_FLOOR_SQRT}"
) -> str:
    return f"""
WITH edges AS (SELECT DISTINCT least(u, v) AS src, greatest(u, v) AS dst FROM {relation} WHERE u <> v),
arcs AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
degrees AS (SELECT src AS node, count(*) AS degree FROM arcs GROUP BY src),
heavy AS (SELECT node FROM degrees WHERE {heavy}),
heavy_edges AS (SELECT * FROM edges WHERE src IN (FROM heavy) AND dst IN (FROM heavy)),
wedges AS (
    SELECT x.src AS a, x.dst AS b, y.dst AS c, z.src IS NOT NULL AS closed
    FROM heavy_edges x JOIN heavy_edges y ON x.src = y.src AND x.dst < y.dst
    LEFT JOIN heavy_edges z ON z.src = x.dst AND z.dst = y.dst),
triangles AS (
    SELECT x.src AS a, x.dst AS b, y.dst AS c
    FROM heavy_edges x JOIN heavy_edges y ON x.dst = y.src
    JOIN heavy_edges z ON z.src = x.src AND z.dst = y.dst)
"""


def _parse_edges_sql(fields_expr: str) -> str:
    return f"""(
    SELECT try_cast(f[1] AS BIGINT) AS u, try_cast(f[2] AS BIGINT) AS v
    FROM (SELECT {fields_expr} AS f FROM edge_lines)
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+'))"""


def _rule_summary_sql(rule: str, threshold: str, comparison: str = ">=") -> str:
    return f"""({_graph_ctes(heavy=f"degree {comparison} {threshold}")}
SELECT '{rule}' AS rule, {threshold}::DOUBLE AS threshold, (SELECT count(*) FROM heavy) AS heavy_nodes,
       (SELECT count(*) FROM heavy_edges) AS heavy_edges, (SELECT count(*) FROM triangles) AS heavy_triangles
WHERE EXISTS (FROM edges))"""


EDGE_LINE_STATUSES = r"""
WITH found AS (
    SELECT line_id, line, regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', ['u', 'v']) AS pair,
           try_cast(pair['u'] AS BIGINT) AS x, try_cast(pair['v'] AS BIGINT) AS y
    FROM edge_lines)
SELECT line_id,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN regexp_matches(line, '^[ \t]*#') THEN 'comment'
            WHEN NOT regexp_matches(line, '[0-9][ \t]+[0-9]') THEN 'no_pair'
            WHEN x IS NULL OR y IS NULL THEN 'overflow'
            WHEN x = y THEN 'self_loop' ELSE 'edge' END AS status,
       CASE WHEN status IN ('edge', 'self_loop') THEN x END AS u,
       CASE WHEN status IN ('edge', 'self_loop') THEN y END AS v
FROM found"""

TRIANGLES_OF_LOOSE_LINES = (
    _graph_ctes(f"({EDGE_LINE_STATUSES})") + "SELECT * FROM triangles"
)

TRIANGLES_OF_DELIMITED_LINES = (
    _graph_ctes(_parse_edges_sql("string_split(line, ' ')"), f"degree > {_FLOOR_SQRT}")
    + "SELECT * FROM triangles"
)

TRIANGLES_OF_WHITESPACE_LINES = (
    _graph_ctes(
        _parse_edges_sql(r"regexp_extract_all(line, '[^ \t]+')"), f"degree >= {_SQRT}"
    )
    + "SELECT * FROM triangles"
)

CANONICAL_EDGES = """
SELECT least(u, v) AS src, greatest(u, v) AS dst, count(*) AS n_rows
FROM edge_pairs WHERE u <> v GROUP BY ALL"""

SYMMETRIC_EDGES = f"""{_graph_ctes()}
SELECT src, dst, EXISTS (FROM edge_pairs WHERE u = src AND v = dst) AS observed FROM arcs"""

NODE_DEGREES = f"""{_graph_ctes()}
SELECT src AS node, count(*) FILTER (dst > src) AS src_count, count(*) FILTER (dst < src) AS dst_count,
       count(*) AS degree
FROM arcs GROUP BY src"""

DEGREE_RANKING = f"""{_graph_ctes()}
SELECT node, degree, node IN (FROM heavy) AS is_heavy, row_number() OVER (ORDER BY degree DESC, node) AS rank
FROM degrees"""

HEAVY_EDGES = _graph_ctes() + "SELECT * FROM heavy_edges"

HEAVY_WEDGES = _graph_ctes() + "SELECT * FROM wedges"

HEAVY_TWO_HOP_PATHS = f"""{_graph_ctes()},
steps AS (SELECT src, dst FROM heavy_edges UNION ALL SELECT dst, src FROM heavy_edges)
SELECT x.src AS a, x.dst AS b, y.dst AS c, z.src IS NOT NULL AS closed
FROM steps x JOIN steps y ON x.dst = y.src AND x.src < y.dst
LEFT JOIN heavy_edges z ON z.src = x.src AND z.dst = y.dst"""

HEAVY_TRIANGLES = _graph_ctes() + "SELECT * FROM triangles"

TRIANGLES_ABOVE_MEAN_DEGREE = (
    _graph_ctes(heavy=f"degree >= {_MEAN_STDDEV}") + "SELECT * FROM triangles"
)

TRIANGLES_OF_TOP_DECILE = (
    _graph_ctes(heavy=f"degree >= {_QUANTILE}") + "SELECT * FROM triangles"
)

GRAPH_SUMMARY = f"""{_graph_ctes()}
SELECT (SELECT count(*) FROM edges) AS edges, {_FLOOR_SQRT}::BIGINT AS threshold,
       (SELECT count(*) FROM heavy) AS heavy_nodes, (SELECT count(*) FROM triangles) AS heavy_triangles"""

TRIANGLE_TRACE = f"""{_graph_ctes()},
items(stage, a, b, c) AS (
    SELECT 'canonical_edges', src, dst, NULL::BIGINT FROM edges
    UNION ALL SELECT 'heavy_nodes', node, NULL, NULL FROM heavy
    UNION ALL SELECT 'heavy_edges', src, dst, NULL FROM heavy_edges
    UNION ALL SELECT 'side_ab', src, dst, NULL FROM heavy_edges
    UNION ALL SELECT 'side_ac', src, NULL, dst FROM heavy_edges
    UNION ALL SELECT 'candidates', a, b, c FROM wedges
    UNION ALL SELECT 'closing_edges', NULL, src, dst FROM edges
    UNION ALL SELECT 'triangles', a, b, c FROM triangles)
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY a, b, c) AS pos, a, b, c FROM items"""

THRESHOLD_RULE_COMPARISON = "\nUNION ALL ".join(
    [
        _rule_summary_sql("floor_sqrt", _FLOOR_SQRT),
        _rule_summary_sql("floor_sqrt_strict", _FLOOR_SQRT, ">"),
        _rule_summary_sql("sqrt", _SQRT),
        _rule_summary_sql("mean_stddev", _MEAN_STDDEV),
        _rule_summary_sql("quantile", _QUANTILE),
    ]
)

NODE_TRIANGLE_COUNTS = f"""{_graph_ctes(heavy="true")},
corners AS (
    SELECT unnest([a, b, c]) AS node, least(x.degree, y.degree, z.degree) >= {_FLOOR_SQRT} AS all_heavy
    FROM triangles JOIN degrees x ON x.node = a JOIN degrees y ON y.node = b JOIN degrees z ON z.node = c)
SELECT node, degree, count(all_heavy) AS triangles, count(*) FILTER (all_heavy) AS heavy_triangles
FROM degrees LEFT JOIN corners USING (node) GROUP BY ALL"""

TRIANGLE_CHANGES_AFTER_MERGE = f"""
SELECT a, b, c, CASE WHEN was AND stays THEN 'kept' WHEN was THEN 'lost' ELSE 'gained' END AS status
FROM ({_graph_ctes("(FROM edge_pairs WHERE seen_at < TIMESTAMPTZ '2025-03-21 00:00:00+00')")}
      SELECT *, true AS was FROM triangles)
FULL JOIN ({_graph_ctes()} SELECT *, true AS stays FROM triangles) USING (a, b, c)"""

DEGREE_CORE = f"""{_graph_ctes()},
passes AS (
    WITH RECURSIVE remaining(pass, src, dst) AS (
        SELECT 0, src, dst FROM arcs
        UNION ALL
        SELECT pass + 1, src, dst
        FROM (SELECT *, least(count(*) OVER (PARTITION BY src), count(*) OVER (PARTITION BY dst)) AS weakest
              FROM remaining)
        QUALIFY weakest >= 6 AND min(weakest) OVER () < 6)
    SELECT pass, src AS node, count(*) AS core_degree FROM remaining GROUP BY ALL)
SELECT node, degree, core_degree FROM passes JOIN degrees USING (node)
QUALIFY min(core_degree) OVER (PARTITION BY pass) >= 6"""
