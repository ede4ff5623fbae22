"""Image model utilities: frozen feature extractors, weight unpooling and class activation maps."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from tallyloom.functions import images
from tallyloom.models.network import Model, Network

# Positions of the red, green and blue peaks in the blue-to-red (jet) colour map.
COLOUR_PEAKS = (0.75, 0.5, 0.25)


@dataclass(frozen=True)
class Backbone:
    """A frozen ``model`` used as a feature extractor, with its input image size and normalization settings."""

    model: Model
    side: int
    mean: images.PerChannel = 0.5
    std: images.PerChannel = 0.5

    def features(self, image: Column) -> Column:
        """Extract features from a three-channel image of any size, after bilinear resizing and normalization."""
        preprocessed = images.normalize(
            images.resize(image, self.side, "bilinear"), self.mean, self.std
        )
        return self.model.scores(images.to_tensor(preprocessed, element="double"))


def unpool_network(network: Network, side: int, pool_size: int) -> Network:
    """Convert a linear model trained on ``average_pool`` output to its equivalent on full images of size ``side``."""
    ((weights, biases),) = network.layers()
    pooled_weights = weights.reshape(
        -1, side // pool_size, side // pool_size, len(biases)
    )
    upsampled = (
        pooled_weights.repeat(pool_size, axis=1).repeat(pool_size, axis=2)
        / pool_size**2
    )
    return Network(
        (len(weights) * pool_size**2, len(biases)),
        np.append(upsampled, biases),
        network.class_names,
    )


def activation_map(
    network: Network, model_input: Column, class_no: Column | str
) -> Column:
    """Compute each pixel's positive contribution to a linear model's class score, as a one-channel image in [0, 1]."""
    if len(network.sizes) > 2:
        raise ValueError("activation maps need a linear model")
    ((weights, _),) = network.layers()

    def compute_activations(pixels: np.ndarray, class_id: int) -> np.ndarray:
        channels = pixels.transpose(2, 0, 1)
        contributions = (
            (weights[:, class_id].reshape(channels.shape) * channels)
            .sum(axis=0)
            .clip(min=0)
        )
        return ((contributions - contributions.min()) / (np.ptp(contributions) or 1))[
            :, :, None
        ]

    return images.map_images(compute_activations, model_input, class_no)


def overlay_heatmap(image: Column, heatmap: Column | str) -> Column:
    """Blend an image 50/50 with a colour-mapped heatmap of values in [0, 1], returning a uint8 colour image."""

    def blend(pixels: np.ndarray, intensities: list[float]) -> np.ndarray:
        colours = (
            1.5
            - 4 * np.abs(np.reshape(intensities, (*pixels.shape[:2], 1)) - COLOUR_PEAKS)
        ).clip(0, 1)
        return ((pixels + 255 * colours) / 2).round().astype(np.uint8)

    return images.map_images(blend, image, heatmap)
