"""Column-level building blocks: the log-line grammar and lenient access times."""

from viewtrail.functions.clock import (
    access_seconds_of,
    access_time_of,
    date_fields,
    is_calendar_time,
)
from viewtrail.functions.logline import (
    LINE_FIELDS,
    LINE_PATTERN,
    STATUS_OK,
    STATUSES,
    VIEWER_PATTERN,
    line_pieces,
    pieces_parse,
    line_status,
    page_of,
    query_of,
    viewer_digits,
    viewer_id_of,
    viewer_of,
)

__all__ = [
    "LINE_FIELDS",
    "LINE_PATTERN",
    "STATUS_OK",
    "STATUSES",
    "VIEWER_PATTERN",
    "access_seconds_of",
    "access_time_of",
    "date_fields",
    "is_calendar_time",
    "line_pieces",
    "pieces_parse",
    "line_status",
    "page_of",
    "query_of",
    "viewer_digits",
    "viewer_id_of",
    "viewer_of",
]
