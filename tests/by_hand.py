"""Naive, sequential reference implementations of the video processing and tracking logic."""

import datetime as dt
import math
import re
from dataclasses import dataclass, field

import numpy as np


def decode(content: bytes) -> list[np.ndarray] | None:
    if content[:4] != b"RAWV":
        return None
    frames, offset = [], 4
    while offset + 4 <= len(content):
        height, width = (
            int.from_bytes(content[pos : pos + 2], "big")
            for pos in (offset, offset + 2)
        )
        pixels = content[offset + 4 : offset + 4 + height * width * 3]
        if len(pixels) < height * width * 3:
            break
        if pixels:
            frames.append(np.frombuffer(pixels, np.uint8).reshape(height, width, 3))
        offset += 4 + len(pixels)
    return frames


def preprocess_frame(frame: np.ndarray) -> np.ndarray:
    def reflect_pad_indices(length: int) -> list[int]:
        index_cycle = [*range(length), *range(length - 2, 0, -1)]
        return [index_cycle[i % len(index_cycle)] for i in range(-7, length + 7)]

    grey = (frame.astype(int) @ [114, 587, 299] + 500) // 1000
    padded = grey[
        np.ix_(reflect_pad_indices(grey.shape[0]), reflect_pad_indices(grey.shape[1]))
    ]
    weights = np.array(
        [
            [math.exp(-(i * i + j * j) / 13.52) for j in range(-7, 8)]
            for i in range(-7, 8)
        ]
    )
    neighbourhoods = np.lib.stride_tricks.sliding_window_view(padded, (15, 15))
    return np.rint(
        np.einsum("rcij,ij->rc", neighbourhoods, weights / weights.sum())
    ).astype(np.uint8)


def detect_bright_regions(image: np.ndarray, min_score: float = 0.5) -> list[tuple]:
    """Return ``(class_id, score, x, y, w, h)`` for each bright region, found by flood fill."""
    height, width = image.shape
    bright_pixels = [(int(r), int(c)) for r, c in np.argwhere(image >= 112)]
    unvisited, boxes = set(bright_pixels), []
    for seed in bright_pixels:
        if seed not in unvisited:
            continue
        unvisited.remove(seed)
        region = [seed]
        for r, c in region:
            neighbours = unvisited.intersection(
                [(r - 1, c), (r + 1, c), (r, c - 1), (r, c + 1)]
            )
            unvisited -= neighbours
            region += neighbours
        rows, columns = zip(*region)
        score = int(image[rows, columns].max()) / 255
        w = (max(columns) - min(columns) + 1) * 1280 // width
        h = (max(rows) - min(rows) + 1) * 720 // height
        if score >= min_score:
            boxes.append(
                (
                    7 if h >= 180 else 2,
                    score,
                    min(columns) * 1280 // width,
                    min(rows) * 720 // height,
                    w,
                    h,
                )
            )
    return boxes


@dataclass
class ReferenceTrack:
    origin: tuple
    vehicle_type: str
    points: list[tuple[int, int]]
    frames_since_start: int
    closed: bool = False

    def record(self, start: dt.datetime) -> tuple | None:
        """Return ``(vehicle_type, direction, speed, timestamp)``, or None if the track is open or too short."""
        zone_points = [point for point in self.points if 420 <= point[1] <= 550]
        if not self.closed or len(self.points) < 4 or len(zone_points) < 2:
            return None
        direction, scale = (
            ("inbound", 0.09)
            if self.points[0][1] < self.points[-1][1]
            else ("outbound", 0.18)
        )
        distance_px = math.sqrt(
            sum((a - b) ** 2 for a, b in zip(zone_points[0], zone_points[-1]))
        )
        speed = round(distance_px * scale / (len(zone_points) * 0.04) * 3.6 * 10) / 10
        seconds = (self.frames_since_start - len(self.points)) // 25
        return (
            self.vehicle_type,
            direction,
            speed,
            start + dt.timedelta(seconds=seconds),
        )


@dataclass
class ReferenceTracker:
    tracks: list[ReferenceTrack] = field(default_factory=list)

    def see(self, source: object, frame_no: int, boxes: list[tuple]) -> None:
        centres = [(int(x + w / 2), int(y + h / 2)) for _, _, x, y, w, h in boxes]
        matched = set()
        for track in self.tracks:
            if track.closed:
                continue
            track.frames_since_start += 1
            x, y = track.points[-1]
            candidates = [
                ((cx - x) ** 2 + (cy - y) ** 2, i) for i, (cx, cy) in enumerate(centres)
            ]
            squared_distance, nearest = min(candidates, default=(2500, 0))
            track.closed = squared_distance >= 2500
            if not track.closed:
                track.points.append(centres[nearest])
                matched.add(nearest)
        for det_idx, box in enumerate(boxes):
            if det_idx not in matched:
                vehicle_type = {2: "car", 7: "truck"}.get(box[0], "unknown")
                self.tracks.append(
                    ReferenceTrack(
                        (source, frame_no, det_idx),
                        vehicle_type,
                        [centres[det_idx]],
                        frame_no,
                    )
                )

    def watch(self, path: str, content: bytes) -> None:
        for frame_no, frame in enumerate(decode(content) or [], 1):
            self.see(path, frame_no, detect_bright_regions(preprocess_frame(frame)))


def position(name: str) -> tuple[str, int, int, int] | None:
    """Parse a segment name into ``(recording, outer part, inner part, inner total)``, or return None if invalid."""
    match = re.search(r"([0-9]+)-of-([0-9]+)-([0-9]+)-of-([0-9]+)", name)
    if match and all(1 <= int(number) <= 99999 for number in match.groups()):
        return name[: match.start()], int(match[1]), int(match[3]), int(match[4])
    return None


def start_time(name: str, modified_at: dt.datetime) -> dt.datetime:
    _, outer, inner, _ = position(name)
    midnight = dt.datetime.combine(modified_at.date(), dt.time())
    return midnight + dt.timedelta(seconds=500 * (outer - 1) + 120 * (inner - 1))


def expected_folder_records(media: list[tuple]) -> list[tuple]:
    rows = []
    for path, modified_at, _, content in media:
        if re.fullmatch(
            r"[^/]*\.(mp4|avi|mov|mkv)", path, re.ASCII | re.IGNORECASE
        ) and position(path):
            tracker = ReferenceTracker()
            tracker.watch(path, content)
            records = (
                track.record(start_time(path, modified_at)) for track in tracker.tracks
            )
            rows += [
                (path, track_id, *record)
                for track_id, record in enumerate(records)
                if record
            ]
    return rows


def expected_arrival_records(media: list[tuple]) -> list[tuple]:
    earliest_files, start_times = {}, {}
    for path, modified_at, _, content in sorted(
        media, key=lambda row: (row[1], row[0])
    ):
        if "/" not in path and position(path) and content.startswith(b"RAWV"):
            earliest_files.setdefault(position(path)[:3], (path, content))
            start_times[path] = start_time(path, modified_at)

    trackers, next_position = {}, None
    for (recording, outer, inner), (path, content) in sorted(earliest_files.items()):
        tracker = trackers.setdefault(recording, ReferenceTracker())
        if (recording, outer, inner) != next_position:
            tracker.see(None, 0, [])
        tracker.watch(path, content)
        next_position = (
            (recording, outer, inner + 1)
            if inner < position(path)[3]
            else (recording, outer + 1, 1)
        )

    records = (
        (t.origin, t.record(start_times[t.origin[0]]))
        for tracker in trackers.values()
        for t in tracker.tracks
    )
    return [(*origin, *record) for origin, record in records if record]
