"""Decoder and detector wrappers that report bad files or frames as a status or null instead of failing the job."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roadtally.settings import Settings
from roadtally.vision.codecs import Codec, TruncatedVideoError, Decoder, Video
from roadtally.vision.detectors import Detector
from roadtally.vision.pictures import gaussian_blur, to_greyscale

log = logging.getLogger(__name__)

BOXES_TYPE = (
    "array<struct<det_idx:int,class_id:bigint,score:double,x:int,y:int,w:int,h:int>>"
)
_BOX_DTYPES = dict(
    class_id=np.int64, score=np.float64, x=np.int32, y=np.int32, w=np.int32, h=np.int32
)
_ARROW_BOXES_TYPE = pa.list_(
    pa.struct(
        {
            "det_idx": pa.int32(),
            **{name: pa.from_numpy_dtype(t) for name, t in _BOX_DTYPES.items()},
        }
    )
)

# These errors indicate a problem with the executor, not the footage. They fail the task so that Spark
# retries it elsewhere instead of rejecting valid files.
_ENVIRONMENT_ERRORS = (ImportError, FileNotFoundError, MemoryError)


class FrameReader:
    """Iterates over a file's non-empty frames. Afterwards ``problem`` is ``unreadable``, ``cut_off`` or None."""

    def __init__(self, decode: Decoder, video: Video):
        self.decode = decode
        self.video = video
        self.problem: str | None = None

    def __iter__(self) -> Iterator[np.ndarray]:
        decoded_any = False
        try:
            for frame in self.decode(self.video):
                decoded_any = True
                if frame.size:
                    yield frame
        except _ENVIRONMENT_ERRORS:
            raise
        except Exception as error:
            self.problem = (
                "cut_off"
                if decoded_any or isinstance(error, TruncatedVideoError)
                else "unreadable"
            )
            log.info("file is %s: %r", self.problem, error)


def try_get_duration(codec: Codec, video: Video) -> float | None:
    try:
        return codec.duration_s(video)
    except _ENVIRONMENT_ERRORS:
        raise
    except Exception as error:
        log.info("file is unreadable: %r", error)
        return None


def null_boxes(count: int) -> pa.ListArray:
    return pa.nulls(count, _ARROW_BOXES_TYPE)


def detect_boxes(
    detector: Detector, images: np.ndarray, settings: Settings
) -> pa.ListArray:
    """Return the boxes scoring at least ``settings.min_score`` for each BGR image, or null where detection fails."""
    try:
        boxes = detector(gaussian_blur(to_greyscale(images), settings.blur_size))
    except _ENVIRONMENT_ERRORS:
        raise
    except Exception as error:
        if len(images) > 1:
            return pa.concat_arrays(
                [detect_boxes(detector, image[None], settings) for image in images]
            )
        log.warning("the detector failed on a frame: %r", error)
        return null_boxes(1)

    valid_idx = np.flatnonzero(boxes.score >= settings.min_score)
    valid_idx = valid_idx[np.argsort(boxes.picture[valid_idx], kind="stable")]
    image_idx = boxes.picture[valid_idx].astype(np.int64)
    offsets = np.searchsorted(image_idx, np.arange(len(images) + 1)).astype(np.int32)
    det_idx = np.arange(len(valid_idx), dtype=np.int32) - offsets[image_idx]
    values = [
        getattr(boxes, name)[valid_idx].astype(dtype)
        for name, dtype in _BOX_DTYPES.items()
    ]
    structs = pa.StructArray.from_arrays([det_idx, *values], ["det_idx", *_BOX_DTYPES])
    return pa.ListArray.from_arrays(offsets, structs)
