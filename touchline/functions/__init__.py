"""Column expressions shared by the operators; all run inside the JVM."""

from touchline.functions.csvline import (
    MATCH_COLUMNS,
    real_date,
    record_fields,
    with_host_result_columns,
    with_match_columns,
    with_result_columns,
)
from touchline.functions.text import (
    clean_line,
    epoch_millis,
    interval_start,
    is_header,
    micros_between,
    trim_ws,
)

__all__ = [
    "MATCH_COLUMNS",
    "clean_line",
    "epoch_millis",
    "interval_start",
    "is_header",
    "micros_between",
    "real_date",
    "record_fields",
    "trim_ws",
    "with_host_result_columns",
    "with_match_columns",
    "with_result_columns",
]
