"""Column expressions for the drying-data dialects; all run inside Spark's codegen."""

from drytrace.functions.parsing import (
    LOGGER_TIME_FORMAT,
    PROTOCOL_TIME_FORMAT,
    RESULT_TIME_FORMAT,
    TICK_LABEL_FORMAT,
    blank_to_null,
    decimal_comma,
    decimal_comma_exact,
    leading_digits,
    micros_between,
    minutes_between,
    normalise_status,
    parse_day_first,
    seconds_between,
    sensor_name,
    time_bin,
    wall_micros,
)

__all__ = [
    "LOGGER_TIME_FORMAT",
    "PROTOCOL_TIME_FORMAT",
    "RESULT_TIME_FORMAT",
    "TICK_LABEL_FORMAT",
    "blank_to_null",
    "decimal_comma",
    "decimal_comma_exact",
    "leading_digits",
    "micros_between",
    "minutes_between",
    "normalise_status",
    "parse_day_first",
    "seconds_between",
    "sensor_name",
    "time_bin",
    "wall_micros",
]
