"""Explicit schemas for all input tables. Schema inference is never used.

Boxes and points are in pixels of a 1280 x 720 view, with y increasing downwards. Frame numbers start at 1.
Rows of ``frames``, ``candidates``, ``detections``, ``tracks`` and ``record_queue`` may be delivered
more than once; every job deduplicates them.
"""

# ``det_idx`` is the box's index in its frame's output, and ``x, y`` is its top-left corner.
_BOX_SCHEMA = (
    "segment_id bigint, frame_no int, det_idx int, class_id bigint, score double,"
    " x int, y int, w int, h int, camera_id bigint"
)

SCHEMAS = {
    # One row per site. A null zone, scale (metres per pixel) or limit (km/h) falls back to the default.
    "cameras": (
        "camera_id bigint, camera_name string, road string, zone_top int, zone_bottom int,"
        " scale_inbound double, scale_outbound double, car_limit int, truck_limit int"
    ),
    # One row per line of the detector's class list.
    "classes": "class_id bigint, class_name string",
    # The upload manifest. ``duration_s`` is null if probing failed.
    "videos": "video_id bigint, file_name string, duration_s double, uploaded_at timestamp_ntz, camera_id bigint",
    # One row per file in an inbox directory, with paths relative to that directory.
    "media": "path string, modified_at timestamp_ntz, size_bytes bigint, content binary",
    # One row per segment delivery. The recording starts at midnight on ``base_date``. ``n_frames`` is null
    # if the file could not be opened, and ``failed_frames`` lists the frames on which the detector failed.
    "segments": (
        "segment_id bigint, segment_name string, base_date date, n_frames int,"
        " failed_frames array<int>, arrived_at timestamp_ntz, camera_id bigint"
    ),
    # Decoder output in read order. ``data`` holds row-major BGR bytes, or null for a failed read.
    "frames": "segment_id bigint, decode_idx int, height int, width int, channels int, data binary",
    # Detector output before and after non-maximum suppression.
    "candidates": _BOX_SCHEMA,
    "detections": _BOX_SCHEMA,
    # Box centres in frame order. ``closed_frame`` is the first frame without a match, or null if still open.
    "tracks": (
        "segment_id bigint, track_id bigint, vehicle_type string, closed_frame int,"
        " path array<struct<frame_no:int,cx:int,cy:int>>, camera_id bigint"
    ),
    # Radar readings for tracks, used as calibration labels.
    "radar_checks": "check_id bigint, segment_id bigint, track_id bigint, radar_kmh double",
    # Completed records queued for storage. A later message for the same track is a correction.
    "record_queue": (
        "message_id bigint, segment_id bigint, track_id bigint, vehicle_type string, direction string,"
        " speed double, time_text string, queued_at timestamp_ntz, camera_id bigint"
    ),
    # The fact table: one row per vehicle, keyed by ``id`` and ``timestamp``. Speeds are km/h with one decimal.
    "tracking_data": (
        "id bigint, vehicle_type string, direction string, speed double, timestamp timestamp_ntz, camera_id bigint"
    ),
}
