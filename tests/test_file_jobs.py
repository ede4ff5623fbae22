"""Test the outputs, input validation and overwrite protection of the file-based jobs and the CLI."""

import json
from contextlib import ExitStack

import pytest

from tallyloom.cli import COMMANDS, main
from tallyloom.jobs import (
    corpus,
    edge_merge,
    faces,
    json_records,
    reviews,
    signs,
    tagging,
    triangles,
)
from tallyloom.jobs.output import job_output
from tallyloom.operators.json_schema import json_shape
from tallyloom.plans.corpus import word_count_job
from tallyloom.runtime.settings import ROWS_PER_KEY, overridden
from tallyloom.runtime.small import create_local_df
from tallyloom.sources.edge_lists import write_triangles
from tallyloom.sources.faces import (
    read_face_csv,
    read_faces,
    filter_valid_faces,
    write_face_csv,
)
from tallyloom.sources.splits import read_splits
from tallyloom.sources.tables import table_path
from tests.support import (
    read_output_lines,
    capture_write_plans,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)

# Wheel graph with five nodes around hub node 4, with irregular whitespace. The non-edge lines are synthetic.
WHEEL_EDGE_TEXT = (
    "# a wheel\n1 2 \n  4  1\n  5  1\n2 4\n2 3\n4 3\n6  3\n6  4\n\n7\n7\n4 5\n6  5"
)
WHEEL_TRIANGLES = ["1 2 4", "1 4 5", "2 3 4", "3 4 6", "4 5 6"]


@pytest.fixture
def run_on_text(spark, tmp_path):
    def run_job(job, text, **options):
        (tmp_path / "input").write_text(text, encoding="utf-8")
        return job(spark, str(tmp_path / "input"), str(tmp_path / "out"), **options)

    return run_job


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / "out" / name))


def report(output_dir):
    return [json.loads(line) for line in read_output_lines(output_dir)]


def test_triangle_job_reports_every_stage_in_order(
    run_on_text, stored, tmp_path, at_any_scale
):
    run_on_text(triangles.list_triangles, WHEEL_EDGE_TEXT)
    output_dir = tmp_path / "out"
    assert sorted(read_output_lines(output_dir / "triangles")) == WHEEL_TRIANGLES
    assert collect_sorted_rows(stored("rejects")) == [
        ("blank", "", 1),
        ("comment", "# a wheel", 1),
        ("no_pair", "7", 2),
    ]
    expected_counts = [
        "edges: 10",
        "threshold: 3",
        "heavy nodes: 6",
        "heavy triangles: 5",
    ]
    assert read_output_lines(output_dir / "summary") == [
        f"output: {output_dir}/triangles",
        *expected_counts,
    ]
    assert read_output_lines(output_dir / "degrees") == [
        "* node 4 degree 5",
        *(f"* node {node} degree 3" for node in "12356"),
    ]
    expected_edges = "12 14 15 23 24 34 36 45 46 56"
    expected_stages = {
        "canonical_edges": expected_edges,
        "heavy_nodes": "1 2 3 4 5 6",
        "heavy_edges": expected_edges,
        "candidates": "124 125 145 234 346 456",
        "triangles": "124 145 234 346 456",
    }
    assert read_output_lines(output_dir / "stages") == [
        " ".join([stage, *(f"{column}={node}" for column, node in zip("abc", row))])
        for stage, rows in expected_stages.items()
        for row in rows.split()
    ]


def test_triangle_job_runs_wedge_join_once(run_on_text, monkeypatch):
    write_plans = capture_write_plans(monkeypatch)
    run_on_text(triangles.list_triangles, WHEEL_EDGE_TEXT)
    assert sum(plan.count("Join [hub") for plan in write_plans) == 1


def test_strict_job_marks_only_nodes_above_threshold(run_on_text, tmp_path):
    assert (
        collect_sorted_rows(
            run_on_text(
                triangles.list_triangles_strict, "1;2\n1;3\n2;3\n1;4;x\n1 5", sep=";"
            )
        )
        == []
    )
    assert read_output_lines(tmp_path / "out/degrees")[:2] == [
        "* node 1 degree 3",
        "  node 2 degree 2",
    ]


def test_rerun_overwrites_only_its_own_outputs(run_on_text, tmp_path):
    (tmp_path / "out").mkdir()
    run_on_text(triangles.list_triangles_csv, "1 2\n2 3\n3 1")
    (tmp_path / "out/notes.txt").write_text("mine")
    run_on_text(triangles.list_triangles_csv, "-4\t5\n5 6\n6 -4")
    assert read_output_lines(tmp_path / "out/triangles") == ["-4,5,6"]
    assert (tmp_path / "out/notes.txt").read_text() == "mine"


def test_rejects_output_directory_owned_by_another_job(run_on_text, tmp_path):
    run_on_text(triangles.list_triangles_csv, "1 2\n2 3\n3 1")
    with pytest.raises(FileExistsError):
        run_on_text(triangles.list_triangles, WHEEL_EDGE_TEXT)
    assert read_output_lines(tmp_path / "out/triangles") == ["1,2,3"]


def test_does_not_overwrite_unmanaged_directory(run_on_text, tmp_path):
    (tmp_path / "out/triangles").mkdir(parents=True)
    (tmp_path / "out/triangles/drawing.svg").write_text("mine")
    with pytest.raises(FileExistsError):
        run_on_text(triangles.list_triangles_csv, "1 2")
    assert [path.name for path in (tmp_path / "out").rglob("*")] == [
        "triangles",
        "drawing.svg",
    ]


def test_writes_triangles_to_single_file(spark, tmp_path):
    triangles_df = spark.range(0, 8, 1, 4).selectExpr(
        "id AS a", "id + 1 AS b", "id + 2 AS c"
    )
    write_triangles(triangles_df, str(tmp_path / "out"), single_file=True)
    assert (
        len(list(tmp_path.glob("out/part-*"))),
        len(read_output_lines(tmp_path / "out")),
    ) == (1, 8)


def test_validates_paths_before_processing(spark, tmp_path):
    edges_path = tmp_path / "triangles"
    with pytest.raises(FileNotFoundError):
        triangles.list_triangles(spark, str(edges_path), str(tmp_path / "out"))
    edges_path.write_text(WHEEL_EDGE_TEXT)
    for pattern in (edges_path, tmp_path / "tri*", f"{str(tmp_path)[:-1]}?/triangles"):
        with pytest.raises(ValueError, match="overlaps"):
            triangles.list_triangles(spark, str(pattern), str(tmp_path))
    assert list(tmp_path.iterdir()) == [edges_path]
    (tmp_path / "out").write_text("a file")
    with pytest.raises(FileExistsError):
        triangles.list_triangles(spark, str(edges_path), str(tmp_path / "out"))


def test_merge_job_reports_lost_triangles_when_threshold_increases(spark, tmp_path):
    def merge_batch(batch_name, edges):
        data_dir = write_tables(
            tmp_path / batch_name, edge_pairs=[(*edge, None) for edge in edges]
        )
        return edge_merge.merge_links(
            spark,
            table_path(data_dir, "edge_pairs"),
            str(tmp_path / "store"),
            f"{data_dir}/out",
        )

    assert collect_sorted_rows(merge_batch("first", [(1, 2), (2, 3), (1, 3)])) == [
        (1, 2, 3, "gained")
    ]
    assert collect_sorted_rows(
        merge_batch("second", [(10, leaf) for leaf in range(11, 17)])
    ) == [(1, 2, 3, "lost")]


def test_word_counts_round_trip_and_are_not_overwritten(run_on_text, tmp_path):
    counts_df = run_on_text(corpus.count_words, 'a\t1 "b" a\t1\n\n\\ \t')
    assert collect_sorted_rows(counts_df) == [
        ("\t", 1),
        ('"b"', 1),
        ("\\", 1),
        ("a\t1", 2),
    ]
    with pytest.raises(FileExistsError):
        run_on_text(corpus.count_words, "other")
    assert "2\ta\t1" in read_output_lines(tmp_path / "out")


def test_word_count_preserves_embedded_byte_order_mark(spark, tmp_path):
    data_dir = write_tables(tmp_path, text_lines=[(1, "\ufeffa"), (2, "\ufeffa")])
    assert collect_sorted_rows(word_count_job(spark, data_dir)) == [("\ufeffa", 2)]


def test_writes_word_pair_counts(run_on_text, tmp_path):
    assert collect_sorted_rows(run_on_text(corpus.count_word_pairs, "b A\na, b")) == [
        ("a", "b", 2)
    ]
    assert read_output_lines(tmp_path / "out") == ["2\ta\tb"]


def test_infers_json_schema_with_mixed_types_sparse_fields_and_special_characters(
    spark, tmp_path
):
    # All records are synthetic, including the malformed ones.
    lines = [
        '{"n": 1, "x": 1, "big": 123456789012345678901234567890123456789012, "mix": {"a": {"b": 1}}, "Text": true}',
        '{"n": null, "x": 2.0, "mix": [1], "text": "s", "nulls": null, "none": [], "empty": {}, "e": 1e3}',
        '{"links": [{"url": "u"}, null, {"span": [[1], []]}], "a.b": {"c[": 1}, "list": [1, {"hidden": 1}]}',
        '{"cut": 1',
        '[{"in_array": 1}]',
        '{"twice": 1} {"twice": 2}',
        '{"nan": NaN}',
    ]
    (tmp_path / "records").write_text("\n".join(lines))
    schema_df = json_records.describe_json(spark, str(tmp_path / "records"))
    expected = {
        "integer": ["n", "big", "links[].span[][]", "`a.b`.`c[`"],
        "double": ["x", "e"],
        "boolean": ["Text"],
        "string": ["text", "mix", "nulls", "none[]", "links[].url", "list[]"],
        "array": ["none", "links", "links[].span", "links[].span[]", "list"],
        "struct": ["empty", "links[]", "`a.b`"],
    }
    assert collect_sorted_rows(schema_df) == sorted(
        (field, dtype, True) for dtype, fields in expected.items() for field in fields
    )


def test_json_export_preserves_nulls_and_newlines(run_on_text, stored, tmp_path):
    exported_df = run_on_text(
        json_records.export_json_field,
        '{"a.b": "x\\ny"}\n{}\n\n{"a.b": "cut',
        field="a.b",
    )
    assert collect_sorted_rows(exported_df) == [(None,), ("x\ny",)]
    assert read_output_lines(tmp_path / "out/export") == [
        '{"a.b":"x\\ny"}',
        '{"a.b":null}',
    ]
    assert collect_sorted_rows(stored("rejects")) == [('{"a.b": "cut', "malformed")]
    assert report(tmp_path / "out/schema") == [
        {"field": "`a.b`", "type": "string", "nullable": True}
    ]


def test_exports_json_exceeding_jvm_parser_limits_in_single_scan(
    run_on_text, stored, tmp_path, monkeypatch
):
    long_string = "x" * 21_000_000
    long_integer = "7" * 1200
    nested_array = "[" * 1000 + "]" * 1000
    values = [
        long_integer,
        nested_array,
        "12345678901234567890.123456789",
        "1e400",
        '{"é":[0.10000000000000000001,"1"]}',
    ]
    valid_lines = [f'{{"text": {value}}}' for value in values] + [
        f'{{"text": "{long_string}", "other": {long_integer}}}'
    ]
    # Synthetic invalid records.
    invalid_lines = [
        '{"text": NaN}',
        '{"text": 1} {"text": 2}',
        '{"text": ' + "[" * 10**6 + "]" * 10**6 + "}",
    ]
    write_plans = capture_write_plans(monkeypatch)
    exported_df = run_on_text(
        json_records.export_json_field, "\n".join(valid_lines + invalid_lines)
    )
    assert sorted(exported_df.toArrow()["text"].to_pylist()) == sorted(
        [*values, long_string]
    )
    assert collect_sorted_rows(stored("rejects").select("reason")) == [
        ("malformed",),
        ("malformed",),
        ("too_deep",),
    ]
    field_types = {row["field"]: row["type"] for row in report(tmp_path / "out/schema")}
    assert field_types == {"text": "string", "other": "integer"}
    assert sum(plan.count("FileScan text") for plan in write_plans) == 1


def test_json_load_preserves_numeric_precision_in_string_fields(run_on_text):
    number = "0.123456789012345678901"
    line = f'{{"score": {number}, "user": {{"name": {number}}}, "tags": [true, [{number}], null], "more": 1}}'
    schema = "score double, user struct<name: string>, tags array<string>"
    records_df = run_on_text(json_records.load_json, line, schema=schema)
    assert collect_sorted_rows(records_df) == [
        (float(number), (number,), ["true", f"[{number}]", None])
    ]


def test_json_shape_normalizes_string_and_numeric_values(spark):
    lines = [
        (r'{"a:1" : [12, -0.5, "x\": 3"], "e": true}',),
        (r'{"a:1": [7, 1E+9, "\\"], "e": true}',),
    ]
    shapes_df = (
        create_local_df(spark, lines, "line string")
        .select(json_shape("line"))
        .distinct()
    )
    assert collect_sorted_rows(shapes_df) == [('{"a:1": [0, 0.0, ""], "e": true}',)]


def test_json_load_rejects_schema_mismatches(run_on_text, stored):
    assert collect_sorted_rows(
        run_on_text(
            json_records.load_json, '{"id": 1}\n{"id": "2"}\n \n3', schema="id int"
        )
    ) == [(1,)]
    assert collect_sorted_rows(stored("rejects")) == [
        ("3", "not_an_object"),
        ('{"id": "2"}', "misfit"),
    ]


def test_json_load_infers_schema(run_on_text):
    records_df = run_on_text(
        json_records.load_json, '{"id": 1}\n{"user": {"name": "x"}}\n{"cut'
    )
    assert records_df.dtypes == [("id", "bigint"), ("user", "struct<name:string>")]
    assert records_df.count() == 2


def test_face_csv_without_ids_is_numbered_in_file_order(spark, tmp_path, as_if_large):
    (tmp_path / "b.csv").write_text(
        "emotion,pixels,Usage\n"
        + "".join(f"{n},1 2,PublicTest\n" for n in range(2, 30))
    )
    (tmp_path / "a.csv").write_text(
        "emotion,pixels,Usage\n0,7,Training\nsad,,Training\n"
    )
    rows = collect_sorted_rows(read_face_csv(spark, str(tmp_path)))
    assert rows[:2] == [(0, 0, "7", "Training"), (1, None, None, "Training")]
    assert rows[2:] == [(n, n, "1 2", "PublicTest") for n in range(2, 30)]


def test_face_ingestion_is_idempotent(run_on_text, stored, tmp_path):
    pixels = " ".join(["9"] * 2304)
    csv_text = f"row_id,emotion,pixels,usage\n1,3,{pixels},Training\n2,3,1 2 3,Training"
    for _ in range(2):
        images_df = run_on_text(faces.ingest_faces, csv_text)
    assert collect_sorted_rows(images_df) == [(1, "train", "Happy", [9] * 2304)]
    assert (tmp_path / "out/images/split=train/class_name=Happy").is_dir()
    assert collect_sorted_rows(stored("rejects")) == [(2, "wrong_length", 3)]


def test_read_faces_is_consistent_across_parquet_csv_and_ingested_images(
    spark, awkward_dir, tmp_path
):
    parquet_path = table_path(awkward_dir, "face_rows")
    csv_path = str(tmp_path / "csv")
    output_dir = str(tmp_path / "out")
    write_face_csv(spark.read.parquet(parquet_path), csv_path)
    faces.ingest_faces(spark, csv_path, output_dir, multi_line=True)
    source_dfs = (
        read_faces(spark, path, multi_line=True)
        for path in (parquet_path, csv_path, f"{output_dir}/images")
    )
    parquet_rows, *other_results = (
        collect_sorted_rows(filter_valid_faces(df)) for df in source_dfs
    )
    assert parquet_rows and other_results == [parquet_rows] * 2
    assert faces.prepare_faces(
        spark, csv_path, str(tmp_path / "prepared"), multi_line=True
    ).count() == len(parquet_rows)


def test_read_splits_labels_rows_by_source_directory(spark, tmp_path):
    for name, label in [("a", 1), ("b", 2)]:
        create_local_df(spark, [(label,)], "label int").write.csv(
            str(tmp_path / name), header=True
        )
    split_dirs = {"train": str(tmp_path / "a"), "test": str(tmp_path / "b")}
    assert collect_sorted_rows(
        read_splits(spark, split_dirs, "label int", "csv", header="true")
    ) == [(1, "train"), (2, "test")]


@pytest.mark.parametrize(
    ("job", "tables", "key", "results"),
    [
        (
            reviews.prepare_reviews,
            ["film_reviews", "word_pieces"],
            "review_id",
            "labels source_splits vocabulary",
        ),
        (
            tagging.prepare_word_tagging,
            ["tagged_sentences"],
            "sentence_id",
            "tag_index word_index",
        ),
        (
            tagging.prepare_subword_tagging,
            ["tagged_sentences", "word_pieces"],
            "sentence_id",
            "tag_index",
        ),
        (faces.prepare_faces, ["face_rows"], "row_id", "class_index split_sizes"),
        (signs.prepare_signs, ["sign_images"], "image_id", "split_sizes"),
    ],
)
def test_every_row_is_either_prepared_or_rejected(
    spark, awkward_dir, stored, tmp_path, job, tables, key, results
):
    job(
        spark,
        *(table_path(awkward_dir, table) for table in tables),
        str(tmp_path / "out"),
    )
    valid_keys, rejected_keys = (
        collect_sorted_rows(stored(name).select(key)) for name in ("dataset", "rejects")
    )
    assert valid_keys and rejected_keys
    assert sorted(valid_keys + rejected_keys) == sorted(
        (row[key],) for row in read_table_rows(awkward_dir, tables[0])
    )
    output_names = {marker.parent.name for marker in tmp_path.glob("out/*/_SUCCESS")}
    assert output_names == {"dataset", "rejects", *results.split()}
    assert list(tmp_path.glob("out/dataset/*split=train"))


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def in_the_test_session(self, spark, monkeypatch):
        monkeypatch.setattr("tallyloom.cli.build_session", lambda name: spark)

    def test_runs_job_with_options(self, tmp_path, capsys):
        (tmp_path / "edges").write_text(WHEEL_EDGE_TEXT)
        main(
            [
                "list-triangles",
                str(tmp_path / "edges"),
                str(tmp_path / "out"),
                "--rule",
                "quantile",
            ]
        )
        assert "threshold: 5" in read_output_lines(tmp_path / "out/summary")
        assert "|  a|  b|  c|" in capsys.readouterr().out

    def test_runs_plan(self, awkward_dir, stored, tmp_path):
        main(
            [
                "run-plan",
                "class_weights",
                awkward_dir,
                "--output",
                str(tmp_path / "out/weights"),
                "--show",
                "0",
            ]
        )
        assert stored("weights").count() == 7

    def test_reports_missing_input_error(self, tmp_path, capsys):
        with pytest.raises(SystemExit, match="2"):
            main(["count-words", str(tmp_path / "missing"), str(tmp_path / "out")])
        assert "no input at" in capsys.readouterr().err

    def test_every_command_has_help(self, capsys):
        for args in ([], *([job.__name__.replace("_", "-")] for job in COMMANDS)):
            with pytest.raises(SystemExit, match="0"):
                main([*args, "--help"])
            assert "usage: tallyloom" in capsys.readouterr().out


def test_partitioned_write_does_not_buffer_rows(spark, tmp_path):
    df = spark.range(0, 300, 1, 1).selectExpr(
        "id", "id % 3 AS part", "array_repeat(float(id), 6912) AS tensor"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "into folders")
    with job_output(spark, str(tmp_path)) as output:
        written_df = output.table("dataset", df, ["part"])
    sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = tracker.getJobIdsForGroup("into folders")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert (
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).peakExecutionMemory() == 0
    )
    assert len(written_df.inputFiles()) == 3
    assert collect_sorted_rows(written_df.selectExpr("id", "part", "tensor[6911]")) == [
        (n, n % 3, n) for n in range(300)
    ]


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_override:
        first_override.enter_context(overridden(spark, {ROWS_PER_KEY: "5"}))
        with overridden(spark, {ROWS_PER_KEY: "5"}):
            first_override.close()
            assert spark.conf.get(ROWS_PER_KEY, None) == "5"
    assert spark.conf.get(ROWS_PER_KEY, None) is None
