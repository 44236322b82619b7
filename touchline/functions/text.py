"""Scalar expressions for names, raw lines and timestamps.

Everything here returns a ``Column`` built from Spark SQL built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of names: space and horizontal tab.
PAD_CHARS = " \t"

# One leading byte-order mark and one trailing carriage return are not part of a line.
_BOM_OR_CR = "^\\x{FEFF}|\\r\\z"

# A header line: its first two comma-separated fields, padded with spaces and
# optionally wrapped in one pair of double quotes, are date and home_team.
HEADER_PATTERN = '^ *(?:date|"date") *, *(?:home_team|"home_team") *(?:,.*)?$'

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove spaces and tabs from both ends; case and Unicode form are kept."""
    return F.btrim(_col(c), F.lit(PAD_CHARS))


def clean_line(c: Column | str) -> Column:
    """Drop one leading U+FEFF and one trailing CR, leaving the rest untouched."""
    return F.regexp_replace(_col(c), _BOM_OR_CR, "")


def is_header(cleaned: Column | str) -> Column:
    """True for a header line of a match file (test on a cleaned line)."""
    return F.coalesce(_col(cleaned).rlike("(?s)" + HEADER_PATTERN), F.lit(False))


def interval_start(ts: Column | str, seconds: int = 20) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return F.window(_col(ts), f"{seconds} seconds").start


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds, for timestamps without time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def epoch_millis(ts_ntz: Column | str) -> Column:
    """Milliseconds since the Unix epoch, reading a zone-less timestamp as UTC."""
    micros = micros_between(F.expr(_EPOCH_NTZ), _col(ts_ntz))
    return F.floor(micros / F.lit(1000)).cast("bigint")
