"""Thresholds and site constants shared by all pipeline stages."""

from dataclasses import dataclass, field


def _setting(default, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Pipeline configuration parameters. Each field is exposed as a command-line option."""

    stretch_s: int = _setting(
        500, "seconds in a stretch, the first cut of a long recording"
    )
    segment_s: int = _setting(120, "seconds in a segment, the unit of processing")
    fps: int = _setting(25, "frames per second")
    camera_id: int = _setting(
        0, "the camera under which records from video files are stored"
    )

    blur_size: int = _setting(15, "side of the Gaussian blur, in pixels (odd)")
    min_score: float = _setting(0.5, "lowest detector score that counts")
    max_overlap: float = _setting(
        0.4, "intersection over union above which the weaker box is dropped"
    )
    car_class: int = _setting(2, "the detector's class id for cars")
    truck_class: int = _setting(7, "the detector's class id for trucks")

    link_px: int = _setting(50, "a track takes a point only if it is nearer than this")
    min_points: int = _setting(4, "fewest points of a track that is measured")
    zone_top: int = _setting(420, "upper edge of the measuring zone, included")
    zone_bottom: int = _setting(550, "lower edge of the measuring zone, included")
    min_zone_points: int = _setting(
        2, "fewest points in the zone of a track that is measured"
    )
    scale_inbound: float = _setting(0.09, "metres per pixel for inbound vehicles")
    scale_outbound: float = _setting(0.18, "metres per pixel for outbound vehicles")

    car_limit: int = _setting(90, "speed limit for cars, km/h")
    truck_limit: int = _setting(80, "speed limit for trucks, km/h")
    alert_kmh: float = _setting(130.0, "speed from which any vehicle raises an alert")
    slot_minutes: int = _setting(5, "length of a report slot; must divide an hour")

    block_frames: int = _setting(
        4096, "most frames of one segment per unit of work; changes no result"
    )
    block_points: int = _setting(
        100_000, "most detections of one segment per unit of work; changes no result"
    )

    def __post_init__(self) -> None:
        positive_fields = "stretch_s segment_s fps blur_size link_px min_zone_points slot_minutes block_frames block_points"
        for name in positive_fields.split():
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.blur_size % 2 == 0:
            raise ValueError("blur_size must be odd")
        if 60 % self.slot_minutes:
            raise ValueError("slot_minutes must divide an hour")

    @property
    def slot_s(self) -> int:
        return 60 * self.slot_minutes


DEFAULTS = Settings()
