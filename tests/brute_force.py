"""Naive reference implementations of the image and model computations, independent of the library code."""

import re

import numpy as np

from tests.support import read_table_rows

MEAN = np.array([0.485, 0.456, 0.406])
STD = np.array([0.229, 0.224, 0.225])


def load_faces(data_dir):
    """Return the valid face rows, adding pixel intensities as ``levels`` and their normalized values as ``x``."""
    valid_rows = []
    for row in read_table_rows(data_dir, "face_rows"):
        fields = re.findall(r"\S+", row["pixels"] or "", re.ASCII)
        pixels = np.array(
            [int(f) for f in fields if f.isascii() and f.isdigit() and int(f) < 256]
        )
        if len(fields) == len(pixels) == 2304 and row["emotion"] in range(7):
            valid_rows.append({**row, "levels": pixels, "x": pixels / 127.5 - 1})
    return valid_rows


def load_sign_images(data_dir):
    """Return the sign rows with a valid image, adding ``planes``, an array indexed ``[channel, row, column]``."""
    return [
        {
            **row,
            "planes": np.array(
                [list(row["rgb"][channel::3]) for channel in range(3)]
            ).reshape(3, h, w),
        }
        for row in read_table_rows(data_dir, "sign_images")
        for h, w in [(row["height"] or 0, row["width"] or 0)]
        if h > 0 and w > 0 and len(row["rgb"] or b"") == 3 * h * w
    ]


def cubic(d):
    d = abs(d)
    return (
        (1.5 * d - 2.5) * d * d + 1
        if d < 1
        else -0.5 * (d - 1) * (d - 2) ** 2 if d < 2 else 0
    )


def linear(d):
    return max(0, 1 - abs(d))


def resize_planes(planes, side, kernel):
    for axis in (1, 2):
        size = planes.shape[axis]
        scale = size / side
        weights = [
            [kernel((j + 0.5 - (i + 0.5) * scale) / max(scale, 1)) for j in range(size)]
            for i in range(side)
        ]
        planes = np.stack([np.average(planes, axis, row) for row in weights], axis)
    return planes


def preprocess_sign(planes):
    return resize_planes(planes, 32, cubic).clip(0, 255).ravel() / 127.5 - 1


def load_head_weights(data_dir, model):
    rows = [
        row
        for row in read_table_rows(data_dir, "head_weights")
        if row["model"] == model
    ]
    rows.sort(key=lambda row: row["class_no"])
    return np.array([row["weights"] for row in rows]), np.array(
        [row["bias"] for row in rows]
    )


def softmax(logits):
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def gradient_sign(weights, bias, x, label):
    logit_grad = softmax(weights @ x + bias)
    logit_grad[label] = 0
    logit_grad[label] = -logit_grad.sum()
    return np.sign(logit_grad @ weights)
