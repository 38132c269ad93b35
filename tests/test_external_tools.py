"""Tests for the ONNX Runtime and ffmpeg adapters."""

import os
import sys

import numpy as np
import pytest

from roadtally.operators.frames import detect_in_frames
from roadtally.sources.folders import load_content
from roadtally.vision import STUB_VISION
from roadtally.vision.codecs import FfmpegCodec
from roadtally.vision.detectors import NetworkDetector
from roadtally.vision.guarded import FrameReader, try_get_duration
from tests.helpers import assert_same_rows, table


def message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode ``(field number, value)`` pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(8 * field_number) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(8 * field_number + 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*field) for field in fields)


def build_onnx_model(corners: list, weights: list) -> bytes:
    """Build a stub ONNX model that returns fixed boxes, with class scores equal to ``weights`` times the input mean."""

    def make_tensor(name: str, values: list) -> bytes:
        array = np.array([values], np.float32)
        return message(
            *((1, size) for size in array.shape),
            (2, 1),
            (8, name),
            (9, array.tobytes()),
        )

    def make_value_info(name: str, *shape: int) -> bytes:
        shape_proto = message(*((1, message((1, size))) for size in shape))
        return message((1, name), (2, message((1, message((1, 1), (2, shape_proto))))))

    graph = message(
        (
            1,
            message(
                (1, "picture"),
                (2, "mean"),
                (4, "ReduceMean"),
                (5, message((1, "keepdims"), (3, 0), (20, 2))),
            ),
        ),
        (1, message((1, "corners"), (2, "boxes"), (4, "Identity"))),
        (1, message((1, "mean"), (1, "weights"), (2, "scores"), (4, "Mul"))),
        (2, "test"),
        (5, make_tensor("corners", corners)),
        (5, make_tensor("weights", weights)),
        (11, make_value_info("picture", 1, 3, 608, 608)),
        (12, make_value_info("boxes", 1, *np.shape(corners))),
        (12, make_value_info("scores", 1, *np.shape(weights))),
    )
    return message((1, 8), (7, graph), (8, message((2, 13))))


def test_onnx_detector_applies_score_threshold_and_non_max_suppression(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    corners = [
        [0, 0, 0.5, 0.5],
        [0.125, 0, 0.5, 0.5],
        [0, 0, 0.5, 0.5],
        [0.5, 0.5, 1, 1],
    ]
    model_path = tmp_path / "model.onnx"
    model_path.write_bytes(
        build_onnx_model(corners, [[0, 0.75], [0, 1], [0.875, 0.1], [0.5, 0]])
    )

    frames = table(
        spark,
        "frames",
        [(1, 0, 4, 6, 3, bytes([204] * 72)), (1, 1, 4, 6, 3, bytes([100] * 72))],
    )
    boxes = detect_in_frames(
        frames, STUB_VISION.with_network(str(model_path))
    ).detections
    assert_same_rows(
        boxes.selectExpr("frame_no", "class_id", "round(score, 2)", "x", "y", "w", "h"),
        [(1, 1, 0.8, 160, 0, 480, 360), (1, 0, 0.7, 0, 0, 640, 360)],
    )


def test_resizes_images_with_half_pixel_centers_and_normalizes():
    captured_inputs = []

    def fake_network(tensor):
        captured_inputs.append(tensor.copy())
        return np.zeros((1, 4)), np.zeros((1, 1))

    NetworkDetector(fake_network, side=4)(np.array([[[0, 255]]], np.uint8))
    np.testing.assert_allclose(
        captured_inputs[0], np.broadcast_to([0, 0.25, 0.75, 1], (1, 3, 4, 4))
    )


def test_with_network_requires_model_path():
    with pytest.raises(ValueError, match="trained ONNX detector"):
        STUB_VISION.with_network("")


# Fake ffprobe and ffmpeg executables. Their "container" format is raw pixels, one 1 x 2 frame per second.
FAKE_PROGRAMS = {
    "ffprobe": """
count = len(open(sys.argv[-1], "rb").read()) // 6 or sys.exit(1)
print(json.dumps({"format": {"duration": str(count)}, "streams": [{"height": 1, "width": 2, "nb_frames": str(count)}]}))
""",
    "ffmpeg": """
option = dict(zip(sys.argv, sys.argv[1:]))
data = open(option["-i"], "rb").read()[6 * int(option.get("-ss", 0)):][: 6 * int(option.get("-t", 99))]
with sys.stdout.buffer if sys.argv[-1] == "-" else open(sys.argv[-1], "wb") as target:
    target.write(data)
""",
}


def test_ffmpeg_adapter_passes_bytes_to_and_from_subprocesses(tmp_path, monkeypatch):
    for name, script in FAKE_PROGRAMS.items():
        (tmp_path / name).write_text(f"#!{sys.executable}\nimport json, sys\n{script}")
        (tmp_path / name).chmod(0o755)
    monkeypatch.setenv("PATH", str(tmp_path), prepend=os.pathsep)
    codec, content = FfmpegCodec(), bytes(range(18))

    assert [try_get_duration(codec, data) for data in (content, b"")] == [3, None]
    assert list(codec.cut(content, [(0, 2), (2, 2)])) == [
        (2, content[:12]),
        (1, content[12:]),
    ]
    (tmp_path / "in place.mp4").write_bytes(content)
    assert list(codec.cut(load_content(f"{tmp_path}/in place.mp4"), [(1, 1)])) == [
        (1, content[6:12])
    ]
    for data, n_frames, expected_error in [
        (content, 3, None),
        (content[:-1], 2, "cut_off"),
        (b"", 0, "unreadable"),
    ]:
        reader = FrameReader(codec.decode, data)
        assert b"".join(frame.tobytes() for frame in reader) == content[: 6 * n_frames]
        assert reader.problem == expected_error
