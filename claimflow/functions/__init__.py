"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from claimflow.functions.expressions import (
    json_scalar,
    json_string,
    json_is_container,
    json_is_object,
    literal_split,
    local_time,
    round_to_long,
    success_status,
    trim_ws,
    upper_trim,
    lower_trim,
    utc_date,
    LOCAL_OFFSET_HOURS,
)

__all__ = [
    "json_scalar",
    "json_string",
    "json_is_container",
    "json_is_object",
    "literal_split",
    "local_time",
    "round_to_long",
    "success_status",
    "trim_ws",
    "upper_trim",
    "lower_trim",
    "utc_date",
    "LOCAL_OFFSET_HOURS",
]
