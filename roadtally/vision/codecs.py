"""Codecs for decoding, probing and splitting a single video file."""

import json
import os
import struct
import subprocess
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import chain, islice
from typing import Protocol

import numpy as np

from roadtally.settings import DEFAULTS
from roadtally.sources.folders import MappedFile

Video = bytes | MappedFile
"""The content of a video file. Mounted files are memory-mapped instead of loaded, and expose their ``path``."""

Decoder = Callable[[Video], Iterable[np.ndarray]]
"""Yields a file's frames as ``height x width x 3`` BGR byte arrays, and raises if decoding cannot continue."""

Span = tuple[int, int]
"""The start offset and duration of a clip, in seconds."""

_MAX_RUN_FRAMES = 256


class UnreadableVideoError(ValueError):
    """The file cannot be opened as a video."""


class TruncatedVideoError(ValueError):
    """The file opens, but ends in the middle of a frame."""


class Codec(Protocol):
    def decode(self, video: Video) -> Iterable[np.ndarray]:
        """See ``Decoder``."""

    def duration_s(self, video: Video) -> float:
        """Return the duration in seconds. Raises if the file cannot be opened."""

    def cut(self, video: Video, spans: Iterable[Span]) -> Iterable[tuple[int, bytes]]:
        """Yield the frame count and encoded clip for each span. Spans must be sorted and non-overlapping."""


@dataclass(frozen=True)
class RawCodec:
    """Codec for uncompressed video: the magic bytes ``RAWV``, then each frame's height, width and BGR pixels."""

    fps: int = DEFAULTS.fps

    MAGIC = b"RAWV"
    HEADER = ">HH"
    HEADER_BYTES = struct.calcsize(HEADER)

    def decode(self, video: Video) -> Iterator[np.ndarray]:
        for run in self._frames(video):
            height, width = struct.unpack_from(self.HEADER, run[0])
            yield from run[:, self.HEADER_BYTES :].reshape(-1, height, width, 3)

    def encode(self, frames: Iterable[np.ndarray]) -> bytes:
        return self.MAGIC + b"".join(
            struct.pack(self.HEADER, *frame.shape[:2]) + frame.tobytes()
            for frame in frames
        )

    def duration_s(self, video: Video) -> float:
        return sum(len(run) for run in self._whole_frames(video)) / self.fps

    def cut(self, video: Video, spans: Iterable[Span]) -> Iterator[tuple[int, bytes]]:
        frames = chain.from_iterable(self._whole_frames(video))
        position_s = 0
        for start_s, length_s in spans:
            n_skipped = (start_s - position_s) * self.fps
            clip_frames = list(
                islice(frames, n_skipped, n_skipped + length_s * self.fps)
            )
            position_s = start_s + length_s
            yield len(clip_frames), b"".join([self.MAGIC, *clip_frames])

    def _whole_frames(self, video: Video) -> Iterator[np.ndarray]:
        with suppress(TruncatedVideoError):
            yield from self._frames(video)

    def _frames(self, video: Video) -> Iterator[np.ndarray]:
        """Yield runs of consecutive non-empty frames of the same size, with one row per frame including its header."""
        content = memoryview(video)
        if content[: len(self.MAGIC)] != self.MAGIC:
            raise UnreadableVideoError("not a raw video")
        remaining = content[len(self.MAGIC) :]
        while remaining:
            if len(remaining) < self.HEADER_BYTES:
                raise TruncatedVideoError("incomplete frame header")
            height, width = struct.unpack_from(self.HEADER, remaining)
            frame_size = self.HEADER_BYTES + height * width * 3
            if len(remaining) < frame_size:
                raise TruncatedVideoError("incomplete frame")
            n_lookahead = min(len(remaining) // frame_size, _MAX_RUN_FRAMES)
            lookahead = np.frombuffer(
                remaining, np.uint8, n_lookahead * frame_size
            ).reshape(n_lookahead, frame_size)
            headers = lookahead[:, : self.HEADER_BYTES]
            same_size = (headers == headers[0]).all(axis=1)
            run = lookahead if same_size.all() else lookahead[: same_size.argmin()]
            if height and width:
                yield run
            remaining = remaining[run.size :]


class FfmpegCodec:
    """Codec for compressed video. Requires Linux executors with ``ffmpeg`` and ``ffprobe`` installed."""

    def decode(self, video: Video) -> Iterator[np.ndarray]:
        with _as_seekable_path(video) as input_path:
            stream = _probe(input_path)["streams"][0]
            shape = (stream["height"], stream["width"], 3)
            command = _build_ffmpeg_command(
                "-noautorotate", input_path, "-f rawvideo -pix_fmt bgr24 -"
            )
            with subprocess.Popen(command, stdout=subprocess.PIPE) as process:
                while pixels := process.stdout.read(int(np.prod(shape))):
                    yield np.frombuffer(pixels, np.uint8).reshape(shape)
            if process.returncode:
                raise TruncatedVideoError(
                    f"ffmpeg ended with status {process.returncode}"
                )

    def duration_s(self, video: Video) -> float:
        with _as_seekable_path(video) as input_path:
            return float(_probe(input_path)["format"]["duration"])

    def cut(self, video: Video, spans: Iterable[Span]) -> Iterator[tuple[int, bytes]]:
        with _as_seekable_path(video) as input_path:
            for start_s, length_s in spans:
                with _as_seekable_path(b"") as output_path:
                    command = _build_ffmpeg_command(
                        f"-ss {start_s}",
                        input_path,
                        f"-t {length_s} -c copy -f mp4 -y {output_path}",
                    )
                    subprocess.run(command, check=True)
                    with open(output_path, "rb") as segment:
                        yield int(
                            _probe(output_path)["streams"][0]["nb_frames"]
                        ), segment.read()


def get_codec(name: str, fps: int = DEFAULTS.fps) -> Codec:
    """Return the codec with the given name, either ``raw`` or ``ffmpeg``."""
    return {"raw": RawCodec(fps), "ffmpeg": FfmpegCodec()}[name]


@contextmanager
def _as_seekable_path(video: Video) -> Iterator[str]:
    """Yield a path to the video that subprocesses can open. MP4 requires seeking, so a pipe cannot be used."""
    if isinstance(video, MappedFile):
        yield video.path
        return
    with open(os.memfd_create("video"), "wb") as file:
        file.write(video)
        file.flush()
        yield f"/proc/{os.getpid()}/fd/{file.fileno()}"


def _build_ffmpeg_command(
    input_options: str, input_path: str, output_options: str
) -> list[str]:
    return [
        "ffmpeg",
        "-nostdin",
        "-v",
        "error",
        *input_options.split(),
        "-i",
        input_path,
        *output_options.split(),
    ]


def _probe(path: str) -> dict:
    options = "-v error -of json -show_format -show_streams -select_streams v:0".split()
    return json.loads(
        subprocess.run(
            ["ffprobe", *options, path], check=True, stdout=subprocess.PIPE
        ).stdout
    )
