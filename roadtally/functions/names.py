"""Parse and format file and segment names. A segment's name is the only source of its time offset."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
)

UPLOAD_SUFFIX = ".mp4"
VIDEO_EXTENSIONS = ("mp4", "avi", "mov", "mkv")

# Matches a-of-b-c-of-d: chunk a of b, and segment c of d within that chunk. The lookbehind
# and possessive quantifiers keep matching linear-time on names with long runs of digits.
POSITION_PATTERN = r"(?<![0-9])[0-9]++-of-[0-9]++-[0-9]++-of-[0-9]++"
# Each of the four numbers must be between 1 and 99999.
_VALID_POSITION_PATTERN = r"\A{0}-of-{0}-{0}-of-{0}\z".format("0*+[1-9][0-9]{0,4}")


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def upload_stem(path: Column) -> Column:
    """Return an upload's file name without its directory or extension."""
    name = base_name(path)
    return left(name, length(name) - len(UPLOAD_SUFFIX))


def format_part_name(stem: Column, part: Column, total: Column) -> Column:
    """Format a part name as ``STEM-PART-of-TOTAL``."""
    return concat_ws("-", stem, part, lit("of"), total)


def video_extension(path: Column) -> Column:
    """Return the lowercase extension of a video file, or null for any other file."""
    extension = regexp_extract(path, rf"(?i)\.({'|'.join(VIDEO_EXTENSIONS)})\z", 1)
    return nullif(lower(extension), lit(""))


def first_position(name: Column) -> Column:
    """Extract the first ``a-of-b-c-of-d`` match from ``name``, or an empty string if there is none."""
    return regexp_extract(name, POSITION_PATTERN, 0)


def is_valid_position(text: Column) -> Column:
    return text.rlike(_VALID_POSITION_PATTERN)


def is_timed(name: Column) -> Column:
    """Return whether ``name`` encodes a valid segment position within a recording."""
    return is_valid_position(first_position(name))
