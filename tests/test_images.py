"""Tests for image functions and the plans that use them, checked against NumPy reference implementations."""

import json
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tallyloom.functions import augment, images
from tallyloom.jobs.faces import export_face_files, prepare_faces
from tallyloom.jobs.image_trees import prepare_image_tree
from tallyloom.jobs.signs import extract_pooled_features
from tallyloom.plans import faces, signs
from tallyloom.runtime.settings import ARROW_BATCH_BYTES
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import checkpoint
from tallyloom.sources.faces import decode_faces
from tallyloom.sources.image_folders import (
    image_decoding_settings,
    read_class_folders,
    write_class_folders,
)
from tallyloom.sources.signs import sign_image, filter_valid_images
from tallyloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.brute_force import MEAN, STD
from tests.support import (
    collect_by_key,
    evaluate,
    read_output_lines,
    get_physical_plan,
    capture_write_plans,
    collect_sorted_rows,
    write_tables,
)


def pair_with_source_images(result_df, data_dir):
    rows = collect_by_key(result_df)
    samples = brute_force.load_sign_images(data_dir)
    assert rows.keys() == {sample["image_id"] for sample in samples}
    return [(rows[sample["image_id"]], sample["planes"]) for sample in samples]


def write_image_folder(spark, root, **split_sizes):
    """Write an image folder with the given number of 1x1 images per split, all in the "cat" class."""
    rows = [
        (str(i), split, "cat")
        for split, size in split_sizes.items()
        for i in range(size)
    ]
    files_df = create_local_df(
        spark, rows, "name string, split string, class_name string"
    )
    write_class_folders(
        files_df, images.from_bytes(F.lit(b"\x80"), 1, 1, 1), "name", str(root)
    )
    return str(root)


def generate_augmented_images(spark, recipe, pixels, num_copies):
    image = images.from_bytes(F.lit(pixels.astype(np.uint8).tobytes()), *pixels.shape)
    augmented = augment.get_augmentation(recipe, len(pixels))(image, F.col("id"))
    tensors_df = spark.range(num_copies).select(
        images.to_tensor(augmented, channel_first=False)
    )
    return np.stack(tensors_df.toArrow()[0].to_numpy()).reshape(
        num_copies, *pixels.shape
    )


def test_transforms_on_small_grayscale_image(spark):
    image = images.from_bytes(
        images.parse_pixels(F.lit("0 51 204 255"))["data"], 2, 2, 1
    )
    assert evaluate(spark, images.to_tensor(images.normalize(image))) == pytest.approx(
        [-1, -0.6, 0.6, 1]
    )
    assert evaluate(spark, images.to_pixel_values(images.flip_horizontal(image))) == [
        51,
        0,
        255,
        204,
    ]
    assert evaluate(
        spark, images.to_tensor(images.denormalize(image, 1, 2, clamp=False))
    ) == [1, 103, 409, 511]


def test_null_image_stays_null(spark):
    image = images.from_bytes(F.lit(None).cast("binary"), 2, 2, 1)
    assert evaluate(spark, images.to_tensor(images.resize(image, 4))) is None


def test_nested_image_udfs_use_single_arrow_eval(spark, awkward_dir):
    assert (
        get_physical_plan(signs.sign_scoring(spark, awkward_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_normalize_denormalize_round_trip(spark, small_dir):
    tensors_df = signs.sign_normalize_channels(spark, small_dir)
    for row, planes in pair_with_source_images(tensors_df, small_dir):
        assert (row["height"], row["width"]) == planes.shape[1:]
        expected = [
            (planes[channel] / 255 - MEAN[channel]) / STD[channel]
            for channel in range(3)
        ]
        assert_allclose(row["tensor"], np.ravel(expected), atol=1e-6)
    for row, planes in pair_with_source_images(
        signs.denormalize_images(tensors_df), small_dir
    ):
        assert_allclose(row["image"], np.dstack(planes).ravel() / 255, atol=1e-6)


def test_grayscale_resize(spark, small_dir):
    for row, planes in pair_with_source_images(
        signs.sign_grayscale_resize(spark, small_dir), small_dir
    ):
        red, green, blue = brute_force.resize_planes(planes, 48, brute_force.linear)
        assert_allclose(
            row["grey"], (0.299 * red + 0.587 * green + 0.114 * blue).ravel(), atol=1e-4
        )


def test_horizontal_flip_in_planar_and_interleaved_layouts(spark, small_dir):
    for row, planes in pair_with_source_images(
        signs.sign_flip(spark, small_dir), small_dir
    ):
        assert list(row["planes"]) == np.flip(planes, 2).ravel().tolist()
        assert list(row["rgb"]) == np.dstack(np.flip(planes, 2)).ravel().tolist()


def test_pooled_features_match_resize_then_average_pool(spark, awkward_dir):
    images_df = filter_valid_images(read_table(spark, awkward_dir, "sign_images"))
    features_df = images_df.select(
        "image_id", extract_pooled_features(sign_image()).alias("features")
    )
    for row, planes in pair_with_source_images(features_df, awkward_dir):
        resized = brute_force.resize_planes(planes, 224, brute_force.linear)
        pooled = (
            ((resized.T / 255 - MEAN) / STD)
            .T.reshape(3, 7, 32, 7, 32)
            .mean(axis=(2, 4))
        )
        assert_allclose(row["features"], pooled.ravel(), atol=1e-6)


def test_sign_dataset(spark, small_dir):
    dataset = collect_by_key(signs.sign_dataset_job(spark, small_dir))
    valid_samples = [
        sample
        for sample in brute_force.load_sign_images(small_dir)
        if sample["label"] in range(43)
    ]
    assert len(dataset) == len(valid_samples)
    for sample in valid_samples:
        row = dataset[sample["image_id"]]
        assert (row["label"], row["new_split"] == "test") == (
            sample["label"],
            sample["split"] == "test",
        )
        assert_allclose(
            row["tensor"], brute_force.preprocess_sign(sample["planes"]), atol=1e-6
        )
    split_sizes = Counter(row["new_split"] for row in dataset.values())
    assert split_sizes["train"] == math.floor(
        0.8 * (split_sizes["train"] + split_sizes["valid"])
    )


@pytest.mark.parametrize("plan", [faces.face_augment_affine, faces.face_augment_noise])
def test_face_augmentation_is_deterministic_and_train_only(spark, awkward_dir, plan):
    rows = collect_by_key(plan(spark, awkward_dir))
    source_faces = brute_force.load_faces(awkward_dir)
    assert (
        rows
        == collect_by_key(plan(spark, awkward_dir))
        != collect_by_key(plan(spark, awkward_dir, seed=1))
    )
    assert len(rows) == len(source_faces)
    change_counts = Counter()
    for face in source_faces:
        row = rows[face["row_id"]]
        assert row["augmented"] == (face["usage"] == "Training")
        assert (
            row["tensor"] == row["tensor"][:2304] * 3
            and max(map(abs, row["tensor"])) <= 1
        )
        change_counts[
            row["augmented"],
            not np.allclose(row["tensor"][:2304], face["x"], atol=1e-6),
        ] += 1
    assert change_counts[False, True] == 0
    assert change_counts[True, True] > 3 * change_counts[True, False]


def test_affine_scale_and_translation_stay_within_bounds(spark):
    square = np.zeros((48, 48, 1))
    square[19:29, 19:29] = 200
    masks = generate_augmented_images(spark, "affine", square, 300)[..., 0] > 90
    areas = masks.sum(axis=(1, 2))
    shifts = np.array([np.argwhere(mask).mean(axis=0) - 23.5 for mask in masks])
    assert 60 < areas.min() < 85 and 120 < areas.max() < 150
    assert 8.5 < np.abs(shifts).max() < 0.2 * 48 + 0.5


def test_sampled_affine_params_match_applied_transform(spark):
    dot = np.zeros((48, 48, 1))
    dot[21:27, 21:27] = 100
    sampled_params = (
        spark.range(40).select(*augment.sample_affine_params(F.col("id"), 48)).collect()
    )
    for image, params in zip(
        generate_augmented_images(spark, "affine", dot, 40)[..., 0],
        sampled_params,
        strict=True,
    ):
        shift = np.argwhere(image > image.max() / 2).mean(axis=0) - 23.5
        assert_allclose(
            shift, [params.dy, -params.dx if params.flipped else params.dx], atol=0.2
        )
        expected_intensity = params.brightness * (
            100 * params.contrast + dot.mean() * (1 - params.contrast)
        )
        assert image.max() == pytest.approx(expected_intensity, rel=1e-5)


def test_color_jitter_shifts_hue_of_rgb_images(spark):
    centers = generate_augmented_images(
        spark, "affine", np.tile([160, 80, 80], (9, 9, 1)), 50
    )[:, 4, 4]
    assert (centers.argmax(axis=1) == 0).all()
    assert (centers[:, 1] - centers[:, 2]).min() < -20 and (
        centers[:, 1] - centers[:, 2]
    ).max() > 20


def test_noise_recipe_applies_steps_with_expected_probabilities(spark):
    augmented = generate_augmented_images(
        spark, "noise", np.full((24, 24, 1), 100), 1000
    )[..., 0]
    unchanged_fraction = (augmented == 100).all(axis=(1, 2)).mean()
    noisy_fraction = (
        np.median(np.abs(np.diff(augmented[:, 7:17, 7:17])), axis=(1, 2)) > 0.1
    ).mean()
    assert unchanged_fraction == pytest.approx(0.5 * 0.8 * 0.8 * 0.5, abs=0.04)
    assert noisy_fraction == pytest.approx(0.2, abs=0.04)


def test_rgb_images_round_trip_and_non_images_read_as_null(spark, tmp_path):
    rows = [
        ("a", "train", "no entry+50%", 2, 3, bytes(range(18))),
        ("b.1", "test", "Ampel ö", 1, 1, b"\xff\x00\x80"),
    ]
    schema = "name string, split string, class_name string, height int, width int, rgb binary"
    images_df = create_local_df(spark, rows, schema)
    root = tmp_path / "my tree"
    for _ in range(2):
        assert write_class_folders(images_df, sign_image(), "name", str(root)) == 2

    (root / "test" / "Ampel ö" / "notes.txt").write_text("not an image " * 9)
    loaded_df = read_class_folders(spark, str(root)).select(
        "name", "split", "class_name", "image.*", "class_index"
    )
    non_image_row = ("notes", "test", "Ampel ö", None, None, None, 0)
    assert collect_sorted_rows(loaded_df.drop("channels")) == [
        (*rows[0], 1),
        (*rows[1], 0),
        non_image_row,
    ]


@pytest.mark.parametrize(
    "plan", [faces.class_folder_scan, signs.image_tree_dataset_job]
)
def test_image_folder_is_decoded_once_without_codegen(
    spark, awkward_dir, monkeypatch, plan
):
    write_plans = capture_write_plans(monkeypatch)
    result_plan = get_physical_plan(plan(spark, awkward_dir))
    (decode_plan,) = [
        plan_text
        for plan_text in [*write_plans, result_plan]
        if "FileScan image" in plan_text
    ]
    # Physical plans mark whole-stage codegen operators with an asterisk.
    assert "*(1)" not in decode_plan and "*(1)" in result_plan


def test_image_formats_decode_identically_with_and_without_codegen(spark, tmp_path):
    class_dir = tmp_path / "train/cat"
    jvm = spark._jvm
    class_dir.mkdir(parents=True)
    # Add two deliberately corrupt image files.
    (class_dir / "text.png").write_text("not an image")
    (class_dir / "empty.png").touch()
    image_types = {
        "bmp": "3BYTE_BGR",
        "gif": "BYTE_INDEXED",
        "jpg": "BYTE_GRAY",
        "png": "INT_ARGB",
    }
    for fmt, image_type in image_types.items():
        java_image = jvm.java.awt.image.BufferedImage(
            3, 2, getattr(jvm.java.awt.image.BufferedImage, f"TYPE_{image_type}")
        )
        java_image.setRGB(1, 0, 0x7F3366CC)
        jvm.javax.imageio.ImageIO.write(
            java_image, fmt, jvm.java.io.File(str(class_dir / f"{fmt}.{fmt}"))
        )
    with image_decoding_settings(spark):
        interpreted_rows = collect_sorted_rows(read_class_folders(spark, str(tmp_path)))
    assert interpreted_rows == collect_sorted_rows(
        read_class_folders(spark, str(tmp_path))
    )
    assert [name for _, name, *_, image in interpreted_rows if image] == list(
        image_types
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_class_folder_scan_drops_duplicate_and_invalid_faces(spark, tmp_path, copies):
    pixel_values = [i % 256 for i in range(2304)]
    pixels = " ".join(map(str, pixel_values))
    invalid_rows = [
        (2, None, pixels, "Training"),
        (3, 0, None, "Training"),
        (4, 0, "", None),
    ]
    data_dir = write_tables(
        tmp_path, face_rows=[(1, 3, pixels, None)] * copies + invalid_rows
    )
    expected = [(1, "test", "Happy", 0, 48, 48, pixel_values)] if copies else []
    assert collect_sorted_rows(faces.class_folder_scan(spark, data_dir)) == expected


def test_prepare_faces_from_image_folder_augments_only_train_split(
    spark, awkward_dir, tmp_path
):
    export_face_files(
        spark, table_path(awkward_dir, "face_rows"), str(tmp_path / "tree")
    )
    dataset = prepare_faces(
        spark, str(tmp_path / "tree"), str(tmp_path / "out"), recipe="affine"
    ).collect()
    source_tensors = np.array(
        [face["x"] for face in brute_force.load_faces(awkward_dir)]
    )
    assert len(dataset) == len(source_tensors) and {row.split for row in dataset} == {
        "train",
        "valid",
        "test",
    }
    for row in dataset:
        assert (
            np.abs(source_tensors - row.tensor[:2304]).max(axis=1).min() > 1e-6
        ) == (row.split == "train")


def test_builds_dataset_from_sign_image_folder(spark, awkward_dir):
    dataset = collect_by_key(signs.image_tree_dataset_job(spark, awkward_dir))
    valid_samples = [
        sample
        for sample in brute_force.load_sign_images(awkward_dir)
        if sample["label"] in range(43)
    ]
    class_names = sorted({str(sample["label"]) for sample in valid_samples})
    assert len(dataset) == len(valid_samples)
    for sample in valid_samples:
        _, split, class_index, *params, tensor = dataset[sample["image_id"]].values()
        red, green, blue = brute_force.resize_planes(
            sample["planes"], 48, brute_force.linear
        )
        unaugmented = np.tile(
            (0.299 * red + 0.587 * green + 0.114 * blue).ravel() / 127.5 - 1, 3
        )
        assert (class_names[class_index], split == "test") == (
            str(sample["label"]),
            sample["split"] == "test",
        )
        assert [
            np.allclose(tensor, unaugmented, atol=1e-6),
            *(param is None for param in params),
        ] == [split != "train"] * 9
    split_sizes = Counter(row["new_split"] for row in dataset.values())
    assert split_sizes["train"] == math.floor(
        0.8 * (split_sizes["train"] + split_sizes["valid"])
    )


def test_prepare_image_tree_reads_externally_written_images(spark, tmp_path):
    class_dir = tmp_path / "tree/test/cat"
    jvm = spark._jvm
    class_dir.mkdir(parents=True)
    (class_dir / "notes.txt").write_text("not an image")
    for fmt, image_type in [
        ("bmp", "TYPE_3BYTE_BGR"),
        ("jpg", "TYPE_BYTE_GRAY"),
        ("png", "TYPE_INT_ARGB"),
    ]:
        white_image = jvm.java.awt.image.BufferedImage(
            1, 1, getattr(jvm.java.awt.image.BufferedImage, image_type)
        )
        white_image.setRGB(0, 0, -1)
        jvm.javax.imageio.ImageIO.write(
            white_image, fmt, jvm.java.io.File(str(class_dir / f"{fmt}.{fmt}"))
        )
    dataset_df = prepare_image_tree(
        spark, str(tmp_path / "tree"), str(tmp_path / "out"), recipe="none", side=2
    )
    assert collect_sorted_rows(dataset_df) == [
        (fmt, "test", 0, pytest.approx([1] * 12)) for fmt in ("bmp", "jpg", "png")
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/rejects"))) == [
        ("test/cat/notes.txt",)
    ]
    with pytest.raises(ValueError, match="recipe"):
        prepare_image_tree(
            spark, str(tmp_path / "tree"), str(tmp_path / "other"), recipe="blur"
        )


def test_prepare_image_tree_scans_pixels_once_and_avoids_range_partitioning(
    spark, tmp_path, monkeypatch
):
    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    image_dir = write_image_folder(spark, tmp_path / "tree", train=5, test=1)
    plans = capture_write_plans(monkeypatch)
    monkeypatch.setattr("tallyloom.operators.ranking.checkpoint", checkpoint_spy)
    prepare_image_tree(spark, image_dir, str(tmp_path / "out"), side=2)
    plan_lines = "\n".join(plans).splitlines()
    scans = [line for line in plan_lines if "FileScan parquet" in line]
    assert len(scans) == 4 and sum("data:binary" in scan for scan in scans) == 1
    assert any("PushedFilters: [IsNull(image.height)]" in scan for scan in scans)
    assert not any("rangepartitioning" in line for line in plan_lines)


@pytest.mark.parametrize(
    ("given", "dealt"),
    [
        ({}, {}),
        ({"test": 2}, {"test": 2}),
        ({"train": 6, "valid": 1, "more": 1}, {"train": 4, "valid": 3, "more": 1}),
    ],
)
def test_non_image_file_adds_class_but_is_excluded_from_splits(
    spark, tmp_path, given, dealt
):
    image_dir = write_image_folder(spark, tmp_path / "tree", **given)
    output_dir = tmp_path / "out"
    rejects, classes = (["train/ant/notes.txt"], ["ant", "cat"]) if given else ([], [])
    for file in rejects:
        (tmp_path / "tree" / file).parent.mkdir(parents=True)
        (tmp_path / "tree" / file).write_text("not an image")
    dataset_df = prepare_image_tree(spark, image_dir, str(output_dir), side=2)
    index, sizes = (
        [*map(json.loads, read_output_lines(output_dir / name))]
        for name in ("class_index", "split_sizes")
    )
    assert sorted((row["class_index"], row["class_name"]) for row in index) == list(
        enumerate(classes)
    )
    assert (
        {row["split"]: row["n"] for row in sizes}
        == Counter(row.new_split for row in dataset_df.collect())
        == dealt
    )
    assert [
        row.file for row in spark.read.parquet(str(output_dir / "rejects")).collect()
    ] == rejects


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 4), ("9m", 9)])
def test_decode_faces_limits_arrow_batch_bytes(spark, monkeypatch, chosen, megabytes):
    @F.arrow_udf("n_values int, data binary")
    def measure_batch_size(pixel_strings: pa.Array) -> pa.Array:
        result_type = pa.struct({"n_values": pa.int32(), "data": pa.binary()})
        return pa.array(
            [(pixel_strings.nbytes // 2**20, None)] * len(pixel_strings), result_type
        )

    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_BYTES, chosen)
    monkeypatch.setattr(images, "parse_pixels", measure_batch_size)
    pixels_expr = "repeat(concat(100 + id % 100, ' '), 2304) AS pixels"
    df = session.range(0, 2000, 1, 1).selectExpr(
        "id AS row_id", "0 AS emotion", pixels_expr, "'Training' AS usage"
    )
    assert collect_sorted_rows(
        decode_faces(df).agg(F.count("*"), F.max("n_values"))
    ) == [(2000, megabytes)]
