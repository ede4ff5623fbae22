"""Image columns and their transformations.

An image is a struct ``height, width, channels, data``. The data runs row by row with the channels of a
pixel together, as unsigned bytes or, once arithmetic has been done on it, as doubles. A null image stays
null. The functions nest, as in ``to_tensor(normalize(resize(image, 32)))``, and such a chain makes one
trip to Python, where NumPy works on whole pictures many times faster than array lambdas on single pixels.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.batches import apply_in_batches, to_list_array

IMAGE_SCHEMA = "height int, width int, channels int, data binary"
BATCH_ROWS = 64

# The channel means and standard deviations that networks pretrained on ImageNet expect, for R, G and B.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)
# The shares of R, G and B in brightness (ITU-R BT.601).
LUMA_WEIGHTS = (0.299, 0.587, 0.114)

Size = Column | int
PerChannel = float | Sequence[float]


def from_bytes(data: Column, height: Size, width: Size, channels: Size) -> Column:
    """An image over existing bytes. Nothing is converted."""
    sizes = {"height": height, "width": width, "channels": channels}
    return F.struct(
        *(F.lit(size).alias(name) for name, size in sizes.items()), data.alias("data")
    )


def from_tensor(tensor: Column | str, height: Size, width: Size) -> Column:
    """An image from a channel-first array of floats, or of integers from 0 to 255."""

    def picture(tensor: pa.ListScalar, height: int, width: int) -> np.ndarray | None:
        if not tensor.is_valid:
            return None
        planes = tensor.values.to_numpy().reshape(-1, height, width)
        return (
            planes if planes.dtype.kind == "f" else planes.astype(np.uint8)
        ).transpose(1, 2, 0)

    def convert(tensors: pa.Array, heights: pa.Array, widths: pa.Array) -> pa.Array:
        return pack_images(
            list(map(picture, tensors, heights.to_pylist(), widths.to_pylist()))
        )

    return apply_in_batches(
        lambda: convert, IMAGE_SCHEMA, BATCH_ROWS, tensor, F.lit(height), F.lit(width)
    )


def parse_pixels(text: Column | str) -> Column:
    """Read values between ASCII white space: a struct of their number ``n_values`` and their bytes ``data``.

    ``data`` is null unless every value is an unsigned integer up to 255.
    """

    def parse(raw: bytes | None) -> tuple[int | None, bytes | None]:
        if raw is None:
            return None, None
        if raw.translate(None, b"0123456789 \t\n\r\v\f"):
            return len(raw.split()), None
        values = np.fromstring(raw.strip(), np.int64, sep=" ")
        return len(values), (
            values.astype(np.uint8).tobytes() if values.max(initial=0) <= 255 else None
        )

    def parse_block(texts: pa.Array) -> pa.Array:
        parsed = [parse(raw) for raw in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(
            parsed, pa.struct({"n_values": pa.int32(), "data": pa.binary()})
        )

    return apply_in_batches(
        lambda: parse_block, "n_values int, data binary", 16 * BATCH_ROWS, text
    )


def to_tensor(
    image: Column, channel_first: bool = True, element: str = "float"
) -> Column:
    """The values as an array of 'float' or 'double', by default with one whole channel after the other."""
    return _to_array(image, channel_first, element)


def to_pixel_values(image: Column) -> Column:
    """The bytes as an array of integers from 0 to 255, in their stored order."""
    return _to_array(image, False, "int")


def to_channel_first(image: Column) -> Column:
    """The image's data with one whole channel after the other."""
    return map_images(lambda picture: picture.transpose(2, 0, 1), image)["data"]


def map_images(
    change: Callable[..., np.ndarray], image: Column, *arguments: Column | str
) -> Column:
    """Apply ``change`` to each picture, an array ``[row, column, channel]``, and to its row's ``arguments``."""

    def change_block(images: pa.Array, *others: pa.Array) -> pa.Array:
        rows = zip(
            unpack_images(images), *(other.to_pylist() for other in others), strict=True
        )
        return pack_images(
            [
                None if picture is None else change(picture, *values)
                for picture, *values in rows
            ]
        )

    return apply_in_batches(
        lambda: change_block, IMAGE_SCHEMA, BATCH_ROWS, image, *arguments
    )


def normalize(image: Column, mean: PerChannel = 0.5, std: PerChannel = 0.5) -> Column:
    """``(value / 255 - mean) / std``. The defaults scale 0 to 255 onto -1 to 1."""
    scale = 1 / (255 * np.asarray(std))
    shift = np.divide(mean, std)
    return map_images(lambda picture: picture * scale - shift, image)


def denormalize(
    image: Column, mean: PerChannel = 0.5, std: PerChannel = 0.5, clamp: bool = True
) -> Column:
    """``value * std + mean``: a normalized image back on the scale from 0 to 1."""
    low, high = (0, 1) if clamp else (-np.inf, np.inf)
    return map_images(
        lambda picture: np.clip(picture * np.asarray(std) + mean, low, high), image
    )


def to_grayscale(image: Column, channels: int = 1) -> Column:
    """The brightness of a colour or grey image, repeated over ``channels``."""
    return map_images(
        lambda picture: brightness(picture).repeat(channels, axis=2), image
    )


def flip_horizontal(image: Column) -> Column:
    """The image flipped from left to right."""
    return map_images(lambda picture: picture[:, ::-1], image)


def resize(
    image: Column, side: int, method: str = "bicubic", grid: int | None = None
) -> Column:
    """Resample values of 0 to 255 onto a square, 'bicubic' or 'bilinear', smoothing where it shrinks.

    With a ``grid`` that divides ``side``, the result is the mean of each of its cells. Both steps are
    linear and are folded into one, so the large square is never built.
    """
    kernel = {"bicubic": _catmull_rom_kernel, "bilinear": _triangle_kernel}[method]
    known: dict[int, np.ndarray] = {}

    def weights(size: int) -> np.ndarray:
        if size not in known:
            scale = size / side
            offsets = np.arange(size) + 0.5 - (np.arange(side)[:, None] + 0.5) * scale
            raw = kernel(np.abs(offsets) / max(scale, 1))
            known[size] = (
                (raw / raw.sum(axis=1, keepdims=True))
                .reshape(grid or side, -1, size)
                .mean(axis=1)
            )
        return known[size]

    def resample(picture: np.ndarray) -> np.ndarray:
        planes = np.ascontiguousarray(picture.transpose(2, 0, 1), np.float64)
        return (
            (weights(len(picture)) @ planes @ weights(picture.shape[1]).T)
            .clip(0, 255)
            .transpose(1, 2, 0)
        )

    return map_images(resample, image)


def average_pool(image: Column, cell: int) -> Column:
    """The mean of each square of ``cell`` by ``cell`` pixels. ``cell`` must divide both sides."""

    def pooled(picture: np.ndarray) -> np.ndarray:
        return sum(
            picture[row::cell, column::cell] / cell**2
            for row in range(cell)
            for column in range(cell)
        )

    return map_images(pooled, image)


def to_grayscale_square(image: Column, side: int) -> Column:
    """A grey or colour image of any size as one channel of a square, resized bilinearly."""
    return resize(to_grayscale(image), side, "bilinear")


def brightness(picture: np.ndarray) -> np.ndarray:
    """The single-channel brightness of a picture."""
    return (
        picture
        if picture.shape[2] == 1
        else (picture @ np.array(LUMA_WEIGHTS))[:, :, None]
    )


def unpack_images(images: pa.Array) -> list[np.ndarray | None]:
    """A block of images as arrays ``[row, column, channel]``."""

    def picture(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
        dtype = np.uint8 if len(data) == height * width * channels else np.float64
        return np.frombuffer(data, dtype).reshape(height, width, channels)

    return [
        picture(**image) if image and image["data"] else None
        for image in images.to_pylist()
    ]


def pack_images(pictures: list[np.ndarray | None]) -> pa.Array:
    """Arrays ``[row, column, channel]`` as a block of images."""

    def fields(picture: np.ndarray) -> tuple:
        values = (
            picture
            if picture.dtype == np.uint8
            else picture.astype(np.float64, copy=False)
        )
        return *picture.shape, np.ascontiguousarray(values).tobytes()

    struct = pa.struct(
        {
            "height": pa.int32(),
            "width": pa.int32(),
            "channels": pa.int32(),
            "data": pa.binary(),
        }
    )
    return pa.array(
        [None if picture is None else fields(picture) for picture in pictures], struct
    )


def _to_array(image: Column, channel_first: bool, element: str) -> Column:
    dtype = {"int": np.int32, "float": np.float32, "double": np.float64}[element]
    axes = (2, 0, 1) if channel_first else (0, 1, 2)

    def convert(images: pa.Array) -> pa.Array:
        return to_list_array(
            [
                None if picture is None else picture.transpose(axes)
                for picture in unpack_images(images)
            ],
            dtype,
        )

    return apply_in_batches(lambda: convert, f"array<{element}>", BATCH_ROWS, image)


def _catmull_rom_kernel(d: np.ndarray) -> np.ndarray:
    return np.select(
        [d < 1, d < 2],
        [1.5 * d**3 - 2.5 * d**2 + 1, -0.5 * d**3 + 2.5 * d**2 - 4 * d + 2],
    )


def _triangle_kernel(d: np.ndarray) -> np.ndarray:
    return np.maximum(0, 1 - d)
