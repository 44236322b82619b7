"""Readers: stored tables, watched folders of arriving files, and topics."""

from touchline.sources.tables import (
    FEED_FILES,
    FEED_LINES,
    MATCH_RESULTS,
    RESULT_LINES,
    SCHEMAS,
    SCORE_CELLS,
    TOPIC_RECORDS,
    read_table,
    table_path,
)

__all__ = [
    "FEED_FILES",
    "FEED_LINES",
    "MATCH_RESULTS",
    "RESULT_LINES",
    "SCHEMAS",
    "SCORE_CELLS",
    "TOPIC_RECORDS",
    "read_table",
    "table_path",
]
