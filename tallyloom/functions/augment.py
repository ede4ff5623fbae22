"""Reproducible random augmentations for training images. Pixel values must be in the range 0 to 255."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.draws import random_below
from tallyloom.functions.images import brightness, map_images

# Augmentation limits: angles in degrees, hue in full turns, noise in grey levels, the rest as fractions.
MAX_ROTATION = 15
MAX_SHEAR = 15
MAX_SHIFT = 0.2
MAX_ZOOM = 0.15
MAX_JITTER = 0.2
MAX_HUE = 0.1
NOISE_VARIANCE = (10, 50)
NUM_HOLES = 2
HOLE_SIZE = 2
RANDOM_RESOLUTION = 2**53

# An augmentation maps (image, seed) to an augmented image. A null seed leaves the image unchanged.
Augmentation = Callable[[Column, Column], Column]


def get_augmentation(name: str, side: int) -> Augmentation:
    """Return the 'affine', 'noise' or 'none' augmentation for square images."""
    augmentations = {
        "affine": partial(augment_affine, side=side),
        "noise": augment_noise,
        "none": lambda image, _: image,
    }
    if name not in augmentations:
        raise ValueError(f"the recipe must be one of {', '.join(augmentations)}")
    return augmentations[name]


def training_seed(key: str, seed: int) -> Column:
    """Return a per-row seed where ``split`` is 'train', and null otherwise."""
    return F.when(F.col("split") == "train", F.xxhash64(F.lit(seed), key))


def sample_flip_and_cutout_params(
    is_eligible: Column, key: str, side: int, seed: int
) -> tuple[Column, Column]:
    """Sample :func:`flip_and_cutout` arguments for square images. Flip and cutout each have probability 0.5."""
    num_positions = side - HOLE_SIZE + 1
    corners = [
        side * random_below(num_positions, seed, f"hole_y{hole}", key)
        + random_below(num_positions, seed, f"hole_x{hole}", key)
        for hole in range(NUM_HOLES)
    ]
    do_flip, do_cutout = (
        is_eligible & (random_below(2, seed, salt, key) == 1)
        for salt in ("flip", "cut")
    )
    return do_flip, F.when(do_cutout, F.array(*corners)).otherwise(F.array()).cast(
        "array<int>"
    )


def flip_and_cutout(
    image: Column, flipped: Column | str, holes: Column | str
) -> Column:
    """Flip the image horizontally if ``flipped``, then zero out a small square for each entry in ``holes``.

    Each entry is the square's top-left corner, encoded as ``width * y + x``.
    """
    return map_images(_flip_and_cutout, image, flipped, holes)


def sample_affine_params(seed: Column, side: int) -> list[Column]:
    """Sample the columns ``angle, brightness, contrast, shear, zoom, dx, dy, flipped``, all null for a null seed.

    Angles are in degrees. Shifts are in whole pixels, positive to the right and downward.
    """

    def sample_signed_uniform(name: str) -> Column:
        return F.when(
            seed.isNotNull(),
            2
            * F.pmod(F.xxhash64(seed, F.lit(name)), F.lit(RANDOM_RESOLUTION))
            / RANDOM_RESOLUTION
            - 1,
        )

    param_ranges = {
        "angle": (0, MAX_ROTATION),
        "brightness": (1, MAX_JITTER),
        "contrast": (1, MAX_JITTER),
        "shear": (0, MAX_SHEAR),
        "zoom": (1, MAX_ZOOM),
    }
    shift_bound = int(MAX_SHIFT * side) + 0.5
    return [
        *(
            (centre + radius * sample_signed_uniform(name)).alias(name)
            for name, (centre, radius) in param_ranges.items()
        ),
        *(
            F.floor(shift_bound * sample_signed_uniform(name) + 0.5)
            .cast("int")
            .alias(name)
            for name in ("dx", "dy")
        ),
        (sample_signed_uniform("flipped") < 0).alias("flipped"),
    ]


def augment_affine(image: Column, seed: Column, side: int) -> Column:
    """Augment an image using parameters from :func:`sample_affine_params`.

    Adjusts brightness and contrast, applies shear, rotation, zoom and shift in one resampling pass, then flips.
    Colour images also get saturation and hue jitter. A null seed leaves the image unchanged.
    """

    def augment(
        picture: np.ndarray, row_seed: int | None, *params: float
    ) -> np.ndarray:
        if row_seed is None:
            return picture
        angle, gain, contrast, shear, zoom, dx, dy, flipped = params
        adjusted = _adjust_brightness_contrast(picture, gain, contrast)
        jittered = (
            adjusted
            if picture.shape[2] == 1
            else _jitter_colour(adjusted, np.random.default_rng(row_seed % 2**64))
        )
        return _flip_and_cutout(
            _warp_affine(jittered, angle, shear, zoom, dx, dy), flipped, []
        )

    return map_images(augment, image, seed, *sample_affine_params(seed, side))


def augment_noise(image: Column, seed: Column) -> Column:
    """Randomly apply flip, cutout, shift-scale-rotate (p=0.5 each), noise and brightness/contrast (p=0.2 each).

    A null seed leaves the image unchanged.
    """

    def augment(picture: np.ndarray, row_seed: int | None) -> np.ndarray:
        if row_seed is None:
            return picture
        rng = np.random.default_rng(row_seed % 2**64)
        do_flip, do_cutout, do_noise, do_brightness_contrast, do_warp = rng.random(
            5
        ) < (0.5, 0.5, 0.2, 0.2, 0.5)
        height, width, _ = picture.shape
        y, x = (
            rng.integers(max(1, side - HOLE_SIZE + 1), size=NUM_HOLES)
            for side in (height, width)
        )
        picture = _flip_and_cutout(picture, do_flip, width * y + x if do_cutout else [])
        if do_noise:
            noise_std = np.sqrt(rng.uniform(*NOISE_VARIANCE))
            picture = np.clip(picture + rng.normal(0, noise_std, picture.shape), 0, 255)
        if do_brightness_contrast:
            picture = _adjust_brightness_contrast(
                picture, *rng.uniform(1 - MAX_JITTER, 1 + MAX_JITTER, 2)
            )
        limits = MAX_ROTATION, MAX_ZOOM, MAX_SHIFT * width, MAX_SHIFT * height
        angle, zoom_delta, dx, dy = rng.uniform(-1, 1, 4) * limits
        return (
            _warp_affine(picture, angle, 0, 1 + zoom_delta, dx, dy)
            if do_warp
            else picture
        )

    return map_images(augment, image, seed)


def _flip_and_cutout(
    picture: np.ndarray, flipped: bool, holes: list[int]
) -> np.ndarray:
    augmented = (picture[:, ::-1] if flipped else picture).copy()
    for corner in holes:
        y, x = divmod(corner, picture.shape[1])
        augmented[y : y + HOLE_SIZE, x : x + HOLE_SIZE] = 0
    return augmented


def _adjust_brightness_contrast(
    picture: np.ndarray, gain: float, contrast: float
) -> np.ndarray:
    scaled = np.clip(picture * gain, 0, 255)
    return np.clip(
        contrast * scaled + (1 - contrast) * brightness(scaled).mean(), 0, 255
    )


def _jitter_colour(picture: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Jitter saturation and hue by scaling each pixel's chroma and rotating it about the grey axis."""
    saturation = rng.uniform(1 - MAX_JITTER, 1 + MAX_JITTER)
    hue_angle = 2 * np.pi * rng.uniform(-MAX_HUE, MAX_HUE)
    grey = picture.mean(axis=2, keepdims=True)
    chroma = picture - grey
    rotated_chroma = chroma * np.cos(hue_angle) + np.cross(
        np.full(3, 3**-0.5), chroma
    ) * np.sin(hue_angle)
    return np.clip(grey + saturation * rotated_chroma, 0, 255)


def _warp_affine(
    picture: np.ndarray, angle: float, shear: float, zoom: float, dx: float, dy: float
) -> np.ndarray:
    """Apply an affine transform about the centre in one bilinear pass, filling out-of-bounds pixels with black."""
    height, width, channels = picture.shape
    angle, shear = np.radians([angle, shear])
    rotation = np.array(
        [[np.cos(angle), -np.sin(angle)], [np.sin(angle), np.cos(angle)]]
    )
    matrix = zoom * rotation @ [[1, 0], [np.tan(shear), 1]]
    size = np.array([[height], [width]])
    centre = (size - 1) / 2
    shift = np.array([[dy], [dx]])
    source_coords = (
        np.linalg.inv(matrix)
        @ (np.indices((height, width)).reshape(2, -1) - centre - shift)
        + centre
    )

    padded = np.zeros((height + 3, width + 3, channels))
    padded[1:-2, 1:-2] = picture
    clipped_coords = np.clip(source_coords + 1, 0, size + 1)
    y, x = floor_coords = clipped_coords.astype(int)
    frac_y, frac_x = (clipped_coords - floor_coords)[:, :, None]
    upper, lower = (
        padded[row, x] * (1 - frac_x) + padded[row, x + 1] * frac_x
        for row in (y, y + 1)
    )
    return (upper * (1 - frac_y) + lower * frac_y).reshape(picture.shape)
