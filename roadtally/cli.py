"""The command line: ``python -m roadtally COMMAND ...``, or the same through ``spark-submit``."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import reports
from roadtally.cluster import build_session
from roadtally.functions.paths import SLOPED_BOTTOM, SLOPED_TOP, Edge
from roadtally.plans import (
    footage,
    frames,
    ingest,
    merging,
    processing,
    publishing,
    records,
)
from roadtally.queries.catalog import QUERIES
from roadtally.settings import Settings
from roadtally.sources.database import Database, append_records, read_records
from roadtally.sources.folders import read_folder
from roadtally.sources.inputs import read_class_list, read_input_or_output, stream_input
from roadtally.sources.tables import read_output
from roadtally.streaming import intake, platoons, tracking, windows
from roadtally.streaming.records import stream_queue_to_records, stream_track_alerts
from roadtally.streaming.stream import Stream
from roadtally.vision import Vision
from roadtally.vision.codecs import Codec, get_codec

_EDGE_ARG_SPEC = dict(nargs=2, type=Fraction, metavar=("SLOPE", "INTERCEPT"))

# Arguments that are not listed here are the locations of input tables.
_ARGUMENTS = {
    "folder": dict(
        help="folder of video files: a URI, or a path that all executors have mounted"
    ),
    "tracking_data": dict(
        help="location of the fact table, or 'database' for the one the environment names"
    ),
    "class_file": dict(help="the detector's text file with one class name per line"),
    "output": dict(help="folder for the job's tables"),
    "table": dict(help="location of a table that a job keeps, such as OUTPUT/records"),
    "name": dict(choices=QUERIES, metavar="name", help="see the command 'queries'"),
    "data_dir": dict(help="folder that holds the input tables as NAME.parquet"),
    "--nested": dict(
        action="store_true",
        help="cut into stretches first, which gives names that carry a time",
    ),
    "--top": dict(
        _EDGE_ARG_SPEC,
        default=SLOPED_TOP,
        help="upper edge of the zone, as two numbers or fractions",
    ),
    "--bottom": dict(
        _EDGE_ARG_SPEC, default=SLOPED_BOTTOM, help="lower edge of the zone, likewise"
    ),
    "--export": dict(
        metavar="FOLDER", help="also write the new segments there as files"
    ),
    "--codec": dict(
        choices=["raw", "ffmpeg"], default="raw", help="how to read video files"
    ),
    "--model": dict(
        help="ONNX detector at a path that executors can open; default: find bright regions"
    ),
    "--history": dict(help="fact table that a new table starts from"),
    "--date": dict(
        type=dt.date.fromisoformat,
        action="append",
        help="redo only this date; may be repeated",
    ),
    "--every": dict(
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; default: drain the input and stop",
    ),
    "--files-per-batch": dict(type=int, help="most input files in one micro-batch"),
    "--database": dict(
        action="store_true",
        help="also write the records to the database that the environment names",
    ),
    "--save": dict(
        metavar="PATH",
        help="write the result to this new Parquet folder instead of showing it",
    ),
    "--rows": dict(type=int, help="show only this many rows; default: all"),
}
_VISION_OPTIONS = ("--codec", "--model")
_STREAM_OPTIONS = ("--every", "--files-per-batch")
_RESULT_OPTIONS = ("--save", "--rows")


@dataclass(frozen=True)
class Call:
    """One run of a command: its arguments, turned into what the jobs take."""

    args: argparse.Namespace

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            f"roadtally {self.args.command}"
        )

    @property
    def output(self) -> str:
        return self.args.output

    @property
    def settings(self) -> Settings:
        return Settings(
            **{field.name: getattr(self.args, field.name) for field in fields(Settings)}
        )

    @property
    def codec(self) -> Codec:
        return get_codec(self.args.codec, self.args.fps)

    @property
    def vision(self) -> Vision:
        vision = Vision(self.codec.decode)
        return vision.with_network(self.args.model) if self.args.model else vision

    @property
    def database(self) -> Database | None:
        return _get_database() if self.args.database else None

    def files(self, subfolders: bool = False) -> DataFrame:
        return read_folder(self.spark, self.args.folder, subfolders)

    def table(self, name: str, location: str | None = None) -> DataFrame:
        location = location or getattr(self.args, name)
        if (name, location) == ("tracking_data", "database"):
            return read_records(self.spark, _get_database())
        return read_input_or_output(self.spark, name, location)

    def stream(self, name: str) -> DataFrame:
        return stream_input(
            self.spark, name, getattr(self.args, name), self.args.files_per_batch
        )

    def run(self, stream: Stream) -> None:
        if self.args.every:
            stream.start(processingTime=self.args.every).awaitTermination()
        else:
            stream.drain()

    def deliver(self, result: DataFrame) -> None:
        if self.args.save:
            result.write.parquet(self.args.save)
            return
        shown = result if self.args.rows is None else result.limit(self.args.rows)
        print(*result.columns, sep="\t")
        for row in shown.toLocalIterator():
            print(*row, sep="\t")


_COMMANDS: dict[str, tuple[Callable[[Call], None], Sequence[str]]] = {}


def _register_command(*arguments: str) -> Callable:
    """Offer the function as a command of the same name; its docstring is the help text."""

    def register(function: Callable[[Call], None]) -> Callable[[Call], None]:
        _COMMANDS[function.__name__.replace("_", "-")] = (function, arguments)
        return function

    return register


@_register_command("videos", "output", "--nested")
def ingest_uploads(call: Call) -> None:
    """Validate a manifest of uploads and store their planned segments by name."""
    ingest.ingest_uploads(
        call.table("videos"), call.output, call.settings, call.args.nested
    )


@_register_command("folder", "output", "--nested", "--codec", "--export")
def cut_videos(call: Call) -> None:
    """Cut uploaded files into segments and store their content by name."""
    ingest.cut_video_files(
        call.files(True), call.output, call.codec, call.settings, call.args.nested
    )
    if call.args.export:
        ingest.export_segments(call.spark, call.output, call.args.export)


@_register_command("folder", "output", "--codec")
def extract_frames(call: Call) -> None:
    """Decode video files into a table of frames."""
    frames.extract_frames(call.files(True), call.output, Vision(call.codec.decode))


@_register_command("frames", "output", *_VISION_OPTIONS)
def detect_objects(call: Call) -> None:
    """Run the detector over a table of frames."""
    frames.detect_objects(call.table("frames"), call.output, call.vision, call.settings)


@_register_command("folder", "output", *_VISION_OPTIONS)
def process_folder(call: Call) -> None:
    """Turn a folder of segments into stored records and alerts."""
    footage.process_video_folder(call.files(), call.output, call.vision, call.settings)


@_register_command("folder", "output", *_VISION_OPTIONS)
def process_footage(call: Call) -> None:
    """Cut uploads as needed, then detect with a network, track and store."""
    if not call.args.model:
        raise SystemExit("name a trained ONNX detector with --model; none is included")
    footage.process_footage(
        call.files(True), call.output, call.codec, call.vision, call.settings
    )


@_register_command("folder", "output", *_VISION_OPTIONS)
def process_versions(call: Call) -> None:
    """Keep records in step with a folder whose subfolders hold other versions of its files."""
    footage.process_video_writes(
        call.files(True), call.output, call.vision, call.settings
    )


@_register_command("folder", "output", *_VISION_OPTIONS)
def uploads_to_reports(call: Call) -> None:
    """Cut uploads, track vehicles across their segments, and publish the four standing reports."""
    footage.uploads_to_reports(
        call.files(True), call.output, call.codec, call.vision, call.settings
    )


@_register_command("folder", "output", *_VISION_OPTIONS)
def violation_clips(call: Call) -> None:
    """Store a marked clip of every speeding vehicle in a folder of segments."""
    footage.violation_clips(call.files(), call.output, call.vision, call.settings)


@_register_command("detections", "segments", "output")
def detections_to_records(call: Call) -> None:
    """Track and measure detections, and store numbered records and alerts."""
    processing.detections_to_records(
        call.table("detections"), call.table("segments"), call.output, call.settings
    )


@_register_command("detections", "segments", "output")
def detections_to_speed_report(call: Call) -> None:
    """Store the records of detections, then write the average-speed log."""
    processing.detections_to_speed_report(
        call.table("detections"), call.table("segments"), call.output, call.settings
    )


@_register_command("detections", "segments", "class_file", "output", *_RESULT_OPTIONS)
def traffic_by_class(call: Call) -> None:
    """Store records with the detector's class names, and report volume and speed per class."""
    tables = (
        call.table("detections"),
        call.table("segments"),
        read_class_list(call.spark, call.args.class_file),
    )
    call.deliver(processing.traffic_by_class(*tables, call.output, call.settings))


@_register_command(
    "detections", "segments", "output", "--top", "--bottom", *_RESULT_OPTIONS
)
def rezone_records(call: Call) -> None:
    """Measure between two sloped edges, correct the stored records and alerts, and list the changes."""
    tables = (call.table("detections"), call.table("segments"))
    edges = (Edge(*call.args.top), Edge(*call.args.bottom))
    call.deliver(processing.rezone_records(*tables, call.output, *edges, call.settings))


@_register_command("record_queue", "output", "--history")
def store_records(call: Call) -> None:
    """Append the queue's valid messages to the fact table."""
    history = (
        call.table("tracking_data", call.args.history) if call.args.history else None
    )
    records.store_records(call.table("record_queue"), call.output, history)


@_register_command("tracking_data")
def load_database(call: Call) -> None:
    """Append records to the database that the environment names."""
    append_records(call.table("tracking_data"), _get_database())


@_register_command("tracking_data", *_RESULT_OPTIONS)
def count_by_direction(call: Call) -> None:
    """Report how many vehicles went in each direction."""
    call.deliver(reports.count_by_direction(call.table("tracking_data")))


@_register_command("tracking_data", *_RESULT_OPTIONS)
def count_over_limit(call: Call) -> None:
    """Report how many vehicles broke the limit for their type."""
    call.deliver(reports.count_over_limit(call.table("tracking_data"), call.settings))


@_register_command("tracking_data", *_RESULT_OPTIONS)
def count_by_time_of_day(call: Call) -> None:
    """Report vehicles per direction and slot of the day."""
    call.deliver(
        reports.count_by_time_of_day(call.table("tracking_data"), call.settings)
    )


@_register_command("tracking_data", "output")
def avg_speed_report(call: Call) -> None:
    """Write the log of average speed per direction and slot of the day."""
    totals = reports.slot_totals(call.table("tracking_data"), call.settings)
    publishing.publish_speed_log(
        reports.speed_report(totals, call.settings), call.output
    )


@_register_command("tracking_data", "output", "--date")
def daily_summary(call: Call) -> None:
    """Publish the daily summary per camera and direction."""
    publishing.publish_daily_summary(
        call.table("tracking_data"), call.output, call.args.date or (), call.settings
    )


@_register_command("tracking_data", "output")
def clean_records(call: Call) -> None:
    """Write the fact table without the records that were stored twice."""
    publishing.publish_clean_records(call.table("tracking_data"), call.output)


@_register_command("segments", "output")
def merge_catalog(call: Call) -> None:
    """Merge a batch of deliveries into the segment catalog."""
    merging.merge_deliveries(call.table("segments"), call.output)


@_register_command("segments", "tracks", "output")
def apply_deliveries(call: Call) -> None:
    """Store the records of a batch of deliveries, replacing those of segments sent again."""
    merging.apply_deliveries(
        call.table("segments"), call.table("tracks"), call.output, call.settings
    )


@_register_command("record_queue", "output")
def merge_corrections(call: Call) -> None:
    """Merge a batch of messages into the table of current records."""
    merging.merge_corrections(call.table("record_queue"), call.output)


@_register_command("tracking_data", "record_queue", "output")
def refresh_totals(call: Call) -> None:
    """Merge a batch of messages into the slot totals, building these from the fact table if absent."""
    merging.build_slot_totals(call.table("tracking_data"), call.output, call.settings)
    merging.refresh_slot_totals(call.table("record_queue"), call.output, call.settings)


@_register_command("folder", "output", "--database", *_VISION_OPTIONS, *_STREAM_OPTIONS)
def stream_folder(call: Call) -> None:
    """Watch a folder, and track vehicles across the segments that land in it."""
    job = call.output, call.vision, call.settings, call.database
    call.run(
        tracking.watch_folder(
            call.spark, call.args.folder, *job, call.args.files_per_batch
        )
    )


@_register_command("detections", "segments", "output", "--database", *_STREAM_OPTIONS)
def stream_detections(call: Call) -> None:
    """Track vehicles across arriving segments, storing records and alerts."""
    segments = call.stream("segments")
    call.run(
        tracking.track_deliveries(
            segments, call.args.detections, call.output, call.settings, call.database
        )
    )


@_register_command("segments", "output", *_STREAM_OPTIONS)
def stream_intake(call: Call) -> None:
    """Admit or reject arriving segments."""
    call.run(
        intake.ingest_segments(call.stream("segments"), call.output, call.settings)
    )


@_register_command("record_queue", "output", "--database", *_STREAM_OPTIONS)
def stream_records(call: Call) -> None:
    """Drain the record queue into the fact table."""
    call.run(
        stream_queue_to_records(call.stream("record_queue"), call.output, call.database)
    )


@_register_command("tracks", "segments", "output", *_STREAM_OPTIONS)
def stream_alerts(call: Call) -> None:
    """Raise a speed alert for each speeding track that arrives."""
    call.run(
        stream_track_alerts(
            call.stream("tracks"), call.table("segments"), call.output, call.settings
        )
    )


@_register_command("tracking_data", "output", *_STREAM_OPTIONS)
def stream_traffic(call: Call) -> None:
    """Keep volume, speed and violations per camera, direction and window current."""
    call.run(
        windows.window_traffic(call.stream("tracking_data"), call.output, call.settings)
    )


@_register_command("tracking_data", "output", *_STREAM_OPTIONS)
def stream_violations(call: Call) -> None:
    """Warn of many violations within a sliding quarter of an hour."""
    call.run(
        windows.sliding_violations(
            call.stream("tracking_data"), call.output, call.settings
        )
    )


@_register_command("tracking_data", "output", *_STREAM_OPTIONS)
def stream_report(call: Call) -> None:
    """Keep the report per slot of the day current."""
    call.run(
        windows.time_of_day_report(
            call.stream("tracking_data"), call.output, call.settings
        )
    )


@_register_command("tracking_data", "output", *_STREAM_OPTIONS)
def stream_platoons(call: Call) -> None:
    """Keep the table of platoons current."""
    call.run(platoons.platoons(call.stream("tracking_data"), call.output))


@_register_command("table", *_RESULT_OPTIONS)
def show(call: Call) -> None:
    """Show or export the current rows of a table that a job keeps."""
    call.deliver(read_output(call.spark, call.args.table))


@_register_command("name", "data_dir", *_RESULT_OPTIONS)
def query(call: Call) -> None:
    """Run a named query on a data set, with the default settings."""
    call.deliver(QUERIES[call.args.name].run(call.spark, call.args.data_dir))


@_register_command()
def queries(_call: Call) -> None:
    """List the named queries."""
    for name, entry in QUERIES.items():
        print(f"{name:30} {entry.purpose}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="roadtally", description="Road-traffic analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (function, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for argument in arguments:
            command.add_argument(
                argument,
                **_ARGUMENTS.get(
                    argument, {"help": f"location of the {argument} table"}
                ),
            )
        if function not in (show, query, queries):
            _add_settings_arguments(command)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadtally").setLevel(logging.INFO)
    _COMMANDS[args.command][0](Call(args))


def _add_settings_arguments(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("settings")
    for field in fields(Settings):
        meaning = f"{field.metadata['meaning']} (default: {field.default})"
        option = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            option, type=field.type, default=field.default, metavar="N", help=meaning
        )


def _get_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise SystemExit("set ROADTALLY_JDBC_URL or POSTGRES_HOST to name the database")
    return database
