"""Column expressions that format report lines, alert messages and overlay labels."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, concat, lit, when

# Downstream consumers of the speed log, alerts and overlay depend on these formats.
REPORT_LINE_TEMPLATE = "(%s, %s %smin, %s, %s km/h)"
ALERT_MESSAGE_TEMPLATE = "Speed Alert: Vehicle %s (%s) detected with speed %s km/h."
OVERLAY_LABEL_TEMPLATE = "ID: %s %s %s"


def format_ordinal(number: Column) -> Column:
    """Format an integer as an ordinal: 1st, 2nd, 3rd, 4th, ..., 11th, 12th, 13th, ..., 21st."""
    last_digit = number % 10
    suffix = (
        when((number % 100).between(11, 13), "th")
        .when(last_digit == 1, "st")
        .when(last_digit == 2, "nd")
        .when(last_digit == 3, "rd")
        .otherwise("th")
    )
    return concat(number.cast("string"), suffix)


def format_two_decimals(value: Column) -> Column:
    """Format to two decimals, rounding the exact binary value half to even; ``%.2f`` would round half up."""
    return call_function("format_number", value, lit("0.00"))


def format_report_line(interval_minutes: int) -> Column:
    """A line such as ``(inbound, 1st 5min, 00:00:00, 86.70 km/h)``."""
    return _fill_template(
        REPORT_LINE_TEMPLATE,
        coalesce("direction", lit("None")),
        format_ordinal(col("interval_index")),
        lit(interval_minutes),
        col("time_label"),
        format_two_decimals(col("average_speed")),
    )


def format_alert_message(vehicle_id_col: str) -> Column:
    """Format a speed alert, reading the vehicle id from the column named by ``vehicle_id_col``."""
    vehicle_type = coalesce("vehicle_type", lit("unknown"))
    return _fill_template(
        ALERT_MESSAGE_TEMPLATE,
        col(vehicle_id_col),
        vehicle_type,
        format_two_decimals(col("speed")),
    )


def format_overlay_label() -> Column:
    """Format an overlay label such as ``ID: 12 car inbound``."""
    return _fill_template(
        OVERLAY_LABEL_TEMPLATE, col("track_id"), col("vehicle_type"), col("direction")
    )


def _fill_template(template: str, *values: Column) -> Column:
    """Fill ``%s`` placeholders by concatenation; ``format_string`` reparses the template per row and is far slower."""
    prefix, *literals = map(lit, template.split("%s"))
    return concat(
        prefix,
        *(
            part
            for value, literal in zip(values, literals)
            for part in (value.cast("string"), literal)
        )
    )
