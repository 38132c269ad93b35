"""The per-picture helpers that run inside tasks, and the places where a caller plugs in their own."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from roadtally.vision.codecs import Decoder, RawCodec
from roadtally.vision.detectors import (
    BrightRegionDetector,
    Detector,
    NetworkDetector,
    load_network,
)


@dataclass(frozen=True)
class Vision:
    """How bytes become pictures and pictures become boxes. The defaults need no external software.

    ``load_detector`` is called once per task. Set ``remove_overlaps`` for a detector that returns
    raw candidates.
    """

    decode: Decoder = RawCodec().decode
    load_detector: Callable[[], Detector] = BrightRegionDetector
    remove_overlaps: bool = False

    def with_network(self, model_path: str) -> "Vision":
        """Detect with the ONNX model at a path that executors can open."""
        if not model_path:
            raise ValueError(
                "name the file of a trained ONNX detector; none is included"
            )
        return replace(
            self,
            load_detector=lambda: NetworkDetector(load_network(model_path)),
            remove_overlaps=True,
        )


STUB_VISION = Vision()
