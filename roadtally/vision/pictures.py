"""Vectorized preprocessing for batches of equally sized images."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np

# BT.601 luma weights for blue, green and red, scaled by 1000.
GREY_WEIGHTS = (114, 587, 299)

_PIXELS_PER_BATCH = 1 << 16
_STRIP_PIXELS = 64


def batch_images(images: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Stack consecutive images of the same shape into batches sized for the CPU cache."""
    for (height, width, _), group in groupby(images, np.shape):
        while batch := list(
            islice(group, max(1, _PIXELS_PER_BATCH // (height * width)))
        ):
            yield np.array(batch)


def to_greyscale(images: np.ndarray) -> np.ndarray:
    """Convert BGR images to 8-bit greyscale, rounding to the nearest integer."""
    weighted = sum(
        images[..., channel].astype(np.uint32) * weight
        for channel, weight in enumerate(GREY_WEIGHTS)
    )
    return ((weighted + 500) // 1000).astype(np.uint8)


def gaussian_blur(images: np.ndarray, kernel_size: int) -> np.ndarray:
    """Apply a Gaussian blur with reflect padding to greyscale images, rounding only once at the end."""
    radius = kernel_size // 2
    sigma = (
        0.3 * (radius - 1) + 0.8
    )  # OpenCV's default sigma for this kernel size; 2.6 for size 15.
    kernel = np.exp(-(np.arange(-radius, radius + 1) ** 2) / (2 * sigma**2))
    kernel /= kernel.sum()

    horizontal_pass = _blur_last_axis(images.astype(np.float64), kernel)
    vertical_pass = _blur_last_axis(horizontal_pass.swapaxes(1, 2), kernel).swapaxes(
        1, 2
    )
    return np.rint(vertical_pass).astype(np.uint8, order="C")


def _blur_last_axis(values: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Convolve the last axis using one small matrix product per strip, several times faster than a pass per weight."""
    length = values.shape[-1]
    rows = values.reshape(-1, length)
    padded_idx = np.pad(np.arange(length), len(kernel) // 2, mode="reflect")
    window_idx = np.lib.stride_tricks.sliding_window_view(padded_idx, len(kernel))

    blurred = np.empty(rows.shape)
    for start in range(0, length, _STRIP_PIXELS):
        strip = slice(start, start + _STRIP_PIXELS)
        source_idx = np.arange(window_idx[strip].min(), window_idx[strip].max() + 1)
        conv_matrix = (source_idx[:, None, None] == window_idx[strip]) @ kernel
        blurred[:, strip] = rows[:, source_idx[0] : source_idx[-1] + 1] @ conv_matrix
    return blurred.reshape(values.shape)


class Resizer:
    """Resizes images of a fixed shape to a square using bilinear interpolation between pixel centres."""

    def __init__(self, height: int, width: int, side: int):
        self._rows, self._columns = (
            self._sources(length, side) for length in (height, width)
        )

    def __call__(self, picture: np.ndarray) -> np.ndarray:
        return self._interpolate(
            self._interpolate(picture.T, *self._columns).T.copy(), *self._rows
        )

    @staticmethod
    def _sources(length: int, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower source index and the fractional offset from it for each output row or column."""
        position = np.clip((np.arange(side) + 0.5) * length / side - 0.5, 0, length - 1)
        return position.astype(np.intp), (position % 1).astype(np.float32)[:, None]

    @staticmethod
    def _interpolate(
        rows: np.ndarray, lower_idx: np.ndarray, fraction: np.ndarray
    ) -> np.ndarray:
        result = np.diff(rows, axis=0, append=rows[-1:]).take(lower_idx, axis=0)
        result *= fraction
        result += rows.take(lower_idx, axis=0)
        return result
