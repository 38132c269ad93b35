"""Object detectors: callables that map a batch of blurred greyscale images to bounding boxes."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from roadtally.vision.pictures import Resizer

# Box coordinates are scaled to this reference resolution, regardless of the input image size.
VIEW_WIDTH, VIEW_HEIGHT = 1280, 720
# Side length of the network's square input image.
NETWORK_INPUT_SIZE = 608
# Class IDs in the 80-class COCO label set.
CAR, TRUCK = 2, 7


class Boxes(NamedTuple):
    """Parallel arrays with one entry per bounding box. ``picture`` is the image's index in the batch."""

    picture: np.ndarray
    class_id: np.ndarray
    score: np.ndarray
    x: np.ndarray
    y: np.ndarray
    w: np.ndarray
    h: np.ndarray


Detector = Callable[[np.ndarray], Boxes]

Network = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps a ``1 x 3 x side x side`` tensor in [0, 1] to K box corner pairs in [0, 1] and K rows of class scores."""


def make_batch_detector(detect_fn: Callable[[np.ndarray], Iterable[tuple]]) -> Detector:
    """Build a batch detector from a function that maps one image to ``(class_id, score, x, y, w, h)`` rows."""

    def detect_batch(images: np.ndarray) -> Boxes:
        detections = [
            (index, *box)
            for index, image in enumerate(images)
            for box in detect_fn(image)
        ]
        return Boxes(
            *np.array(detections, np.float64).reshape(-1, len(Boxes._fields)).T
        )

    return detect_batch


class BrightRegionDetector:
    """Stub for a trained model. Detects each connected bright region as a vehicle and labels tall ones as trucks."""

    def __init__(self, threshold: int = 112, truck_height: int = 180):
        self.threshold = threshold
        self.truck_height = truck_height

    def __call__(self, images: np.ndarray) -> Boxes:
        _, height, width = images.shape
        # Pad each image with a row and column of zeros so the whole batch can be scanned as one array.
        pixels = np.pad(images, ((0, 0), (0, 1), (0, 1))).ravel()
        stride = width + 1
        start, stop = (
            np.flatnonzero(np.diff(pixels >= self.threshold, prepend=False))
            .reshape(-1, 2)
            .T
        )
        labels = _label_runs(start, stop, stride)
        sort_order = np.argsort(labels, kind="stable")
        first_run, region_offsets = np.unique(labels[sort_order], return_index=True)

        def reduce_by_region(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return ufunc.reduceat(values[sort_order], region_offsets)

        image_idx, top = np.divmod(start[first_run] // stride, height + 1)
        bottom = reduce_by_region(np.maximum, start // stride % (height + 1)) + 1
        left = reduce_by_region(np.minimum, start % stride)
        right = reduce_by_region(np.maximum, stop % stride)
        h = (bottom - top) * VIEW_HEIGHT // height
        return Boxes(
            picture=image_idx,
            class_id=np.where(h >= self.truck_height, TRUCK, CAR),
            score=reduce_by_region(np.maximum, np.maximum.reduceat(pixels, start))
            / 255,
            x=left * VIEW_WIDTH // width,
            y=top * VIEW_HEIGHT // height,
            w=(right - left) * VIEW_WIDTH // width,
            h=h,
        )


def _label_runs(start: np.ndarray, stop: np.ndarray, stride: int) -> np.ndarray:
    """Label each run of pixels with the index of the first run in its 4-connected component."""
    first_below = np.searchsorted(stop, start + stride, side="right")
    n_below = np.searchsorted(start, stop + stride) - first_below
    labels = np.arange(len(start))
    upper = np.repeat(labels, n_below)
    lower = first_below[upper] + np.arange(len(upper)) - np.searchsorted(upper, upper)
    while (labels[upper] != labels[lower]).any():
        min_label, max_label = np.sort([labels[upper], labels[lower]], axis=0)
        np.minimum.at(labels, max_label, min_label)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


class NetworkDetector:
    """Runs a network on resized, normalized images and returns each candidate box with its top-scoring class."""

    def __init__(self, network: Network, side: int = NETWORK_INPUT_SIZE):
        self.network = network
        self.side = side

    def __call__(self, images: np.ndarray) -> Boxes:
        resize = Resizer(*images.shape[1:], self.side)
        detections = [
            self._candidates(resize(image / np.float32(255))) for image in images
        ]
        image_idx = np.repeat(
            np.arange(len(images)), [candidates.shape[1] for candidates in detections]
        )
        return Boxes(image_idx, *np.concatenate(detections, axis=1))

    def _candidates(self, image: np.ndarray) -> np.ndarray:
        """Return the candidate boxes as a ``6 x K`` array whose rows are class, score, x, y, w and h."""
        corners, scores = self.network(
            np.broadcast_to(image, (1, 3, self.side, self.side))
        )
        x, y, right, bottom = (
            corners.reshape(-1, 4) * ((VIEW_WIDTH, VIEW_HEIGHT) * 2)
        ).T
        scores = scores.reshape(-1, scores.shape[-1])
        return np.array([scores.argmax(1), scores.max(1), x, y, right - x, bottom - y])


def load_network(model_path: str) -> Network:
    """Load an ONNX model whose first two outputs are box corners and class scores."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1  # Spark already runs one task per core.
    session = onnxruntime.InferenceSession(
        model_path, options, providers=["CPUExecutionProvider"]
    )
    input_name = session.get_inputs()[0].name
    return lambda tensor: session.run(None, {input_name: np.ascontiguousarray(tensor)})[
        :2
    ]
