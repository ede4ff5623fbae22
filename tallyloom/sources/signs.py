"""Variable-size colour images of road signs, stored as ``height``, ``width`` and ``rgb`` bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import images

NUM_SIGN_CLASSES = 43
IMAGE_SIZE = 32

_HAS_VALID_IMAGE = (
    "height > 0 AND width > 0 AND octet_length(rgb) = try_multiply(3L * height, width)"
)
_HAS_VALID_LABEL = f"label >= 0 AND label < {NUM_SIGN_CLASSES}"


def filter_valid_images(signs: DataFrame) -> DataFrame:
    """Return the rows whose byte length matches their image dimensions, regardless of label."""
    return signs.filter(_HAS_VALID_IMAGE)


def filter_valid_signs(signs: DataFrame) -> DataFrame:
    """Return the rows that have both a valid image and a valid label."""
    return filter_valid_images(signs).filter(_HAS_VALID_LABEL)


def sign_rejection_reason() -> Column:
    """Return the rejection reason, 'bad_picture' or 'bad_label', or null for a valid row."""
    invalid_image, invalid_label = (
        F.expr(f"({rule}) IS NOT TRUE") for rule in (_HAS_VALID_IMAGE, _HAS_VALID_LABEL)
    )
    return F.when(invalid_image, "bad_picture").when(invalid_label, "bad_label")


def sign_image() -> Column:
    """Build an image column from ``rgb``, ``height`` and ``width``, which must describe a valid image."""
    return images.from_bytes(F.col("rgb"), F.col("height"), F.col("width"), 3)


def model_input() -> Column:
    """Preprocess the image for the sign models: bicubic resize to 32x32, then normalize to [-1, 1]."""
    return images.normalize(images.resize(sign_image(), IMAGE_SIZE))
