"""Test that streaming jobs resume after a stop or a failure without losing or double-counting rows."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans import corpus_sql, evaluation_sql, graph_sql, streams, streams_sql
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import get_checkpoint_dir
from tallyloom.sources import edge_store
from tallyloom.sources.batched import BatchedTable
from tallyloom.sources.tables import read_table, table_path
from tallyloom.streaming import aggregates, runner
from tallyloom.streaming.faces import track_face_scores
from tallyloom.streaming.triangles import track_heavy_triangles
from tests.support import (
    create_arrow_table,
    assert_same_table,
    capture_write_plans,
    collect_sorted_rows,
    run_sql,
)

STREAMING_CASES = [
    (aggregates.track_word_counts, ["text_lines"], corpus_sql.WORD_COUNTS),
    (
        aggregates.track_node_degrees,
        ["edge_pairs"],
        streams_sql.DEGREES_WITH_FIRST_SEEN,
    ),
    (aggregates.track_epoch_history, ["batch_log"], evaluation_sql.TIMED_EPOCH_HISTORY),
    (aggregates.track_daily_accuracy, ["model_outputs"], streams_sql.DAILY_ACCURACY),
    (track_heavy_triangles, ["edge_pairs"], graph_sql.HEAVY_TRIANGLES),
    (track_face_scores, ["face_rows", "head_weights"], streams_sql.IMAGE_SCORES),
]


@pytest.fixture
def counts(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), "word string, n int", key=["word"])
    return table, lambda batch_id, *rows: table.write(
        create_local_df(spark, rows, table.schema), batch_id
    )


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    STREAMING_CASES,
    ids=[job.__name__ for job, *_ in STREAMING_CASES],
)
def test_recovers_from_failure_after_write(
    spark, awkward_dir, tmp_path, monkeypatch, job, tables, sql
):
    rows = pq.read_table(table_path(awkward_dir, tables[0]))
    source_dir = tmp_path / "source"
    job_args = [
        str(source_dir),
        *(table_path(awkward_dir, name) for name in tables[1:]),
        str(tmp_path / "out"),
    ]
    monkeypatch.setattr(runner, "COMPACT_AFTER", 1)
    source_dir.mkdir()
    pq.write_table(rows.slice(len(rows) // 2), source_dir / "later rows.parquet")
    job(spark, *job_args)

    def write_and_fail(*args, original_write=BatchedTable.write, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("a failure made up for the test")

    pq.write_table(rows.slice(0, len(rows) // 2), source_dir / "earlier rows.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(BatchedTable, "write", write_and_fail)
        job(spark, *job_args)
    assert_same_table(job(spark, *job_args).toArrow(), run_sql(sql, awkward_dir))


def test_multi_file_table_is_streamed_in_place(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "text_lines").repartition(6).write.parquet(
        table_path(tmp_path, "text_lines")
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_dirs = set(checkpoint_dir.glob("tallyloom/*"))
    counts_df = streams.stream_word_count(spark, str(tmp_path))
    assert_same_table(counts_df.toArrow(), run_sql(corpus_sql.WORD_COUNTS, awkward_dir))
    (output_dir,) = set(checkpoint_dir.glob("tallyloom/*")) - existing_dirs
    assert len(list(output_dir.glob("table/*/_SUCCESS"))) == 3


@pytest.mark.parametrize("lines", [3, 300_000])
def test_state_store_config_is_independent_of_input_size(spark, tmp_path, lines):
    spark.range(lines).selectExpr("id AS line_id", "'word' AS line").write.parquet(
        table_path(tmp_path, "text_lines")
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_offset_logs = set(checkpoint_dir.glob("tallyloom/*/checkpoint/offsets/0"))
    assert collect_sorted_rows(streams.stream_word_count(spark, str(tmp_path))) == [
        ("word", lines)
    ]
    (offset_log,) = (
        set(checkpoint_dir.glob("tallyloom/*/checkpoint/offsets/0"))
        - existing_offset_logs
    )
    conf = json.loads(offset_log.read_text().splitlines()[1])["conf"]
    assert conf["spark.sql.streaming.stateStore.providerClass"].endswith(
        "RocksDBStateStoreProvider"
    )
    assert conf["spark.sql.shuffle.partitions"] == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )


def test_stored_triangles_update_when_degree_threshold_changes(
    spark, tmp_path, monkeypatch
):
    def ingest_edges(name, edges):
        pq.write_table(
            create_arrow_table("edge_pairs", [(*edge, None) for edge in edges]),
            tmp_path / "source" / name,
        )
        return collect_sorted_rows(
            track_heavy_triangles(
                spark, str(tmp_path / "source"), str(tmp_path / "out")
            )
        )

    (tmp_path / "source").mkdir()
    assert ingest_edges("triangle", [(1, 2), (2, 3), (3, 1)]) == [(1, 2, 3)]
    assert ingest_edges("star", [(10, leaf) for leaf in range(11, 17)]) == []
    assert ingest_edges("spokes", [(1, 10), (2, 10), (3, 11), (2, 1)]) == [
        (1, 2, 3),
        (1, 2, 10),
    ]

    write_plans = capture_write_plans(monkeypatch)
    assert ingest_edges("no new hub", [(3, 10)]) == [
        (1, 2, 3),
        (1, 2, 10),
        (1, 3, 10),
        (2, 3, 10),
    ]
    (heavy_edges_plan,) = (
        plan for plan in write_plans if "graph/edges" in plan and "src_degree" in plan
    )
    assert re.findall(r"graph/edges/0*(\d+)", heavy_edges_plan) == ["4"]


def test_edge_log_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(edge_store, "COMPACT_AFTER", 1)
    store = edge_store.EdgeStore(spark, str(tmp_path))
    for leaf in (1, 2, 3):
        store.merge(create_local_df(spark, [(0, leaf), (1, 0)], "u bigint, v bigint"))
    assert collect_sorted_rows(store.graph().edges) == [(0, 1), (0, 2), (0, 3)]
    assert len(store.edges.superseded()) == 2


def test_batches_upsert_by_key_and_replayed_batch_applies_once(counts):
    table, write_batch = counts
    assert collect_sorted_rows(table.read()) == []
    write_batch(0, ("a", 1), ("b", 1))
    write_batch(1, ("c", 9))
    write_batch(1, ("a", None), ("c", 1))
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(table.read(as_of=0)) == [("a", 1), ("b", 1)]


def test_read_ignores_uncommitted_batch(counts, tmp_path):
    table, write_batch = counts
    write_batch(0, ("a", 1))
    # Simulate partial output left by a crashed write.
    (tmp_path / "000000000001-delta-0000").mkdir()
    (tmp_path / "000000000001-delta-0000/part-0.parquet").write_text("half a file")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    write_batch(1, ("a", 2))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_compaction_preserves_rows_and_supersedes_earlier_batches(counts):
    table, write_batch = counts
    for batch_id, word in enumerate("aba"):
        write_batch(batch_id, (word, batch_id))
        assert table.superseded() == []
        table.compact(max_batches=2)
    assert len(table.superseded()) == 3
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 1)]
