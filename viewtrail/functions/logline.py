"""Column expressions for the access-log line grammar.

A log line has the shape::

    HOST DATE CLIENT "METHOD PATH" STATUS SIZE "REFERER" "UA"OTHER

HOST, DATE, METHOD, PATH, UA and OTHER are kept, and STATUS SIZE on request. The
client and referer parts are skipped; all parts must be present and non-empty.

Everything here is a plain ``Column -> Column`` builder made of Spark's
built-in, JVM-side expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line grammar as a Java regular expression (Spark evaluates regular
# expressions with java.util.regex). Each skipped or captured part is the
# shortest non-empty text before its delimiter. Atomic groups commit to that
# earliest delimiter: a later choice can never make a failing line match,
# so the captures equal those of plain lazy matching, while hostile lines of
# tens of kilobytes are rejected without polynomial backtracking.
# '.' excludes the Java line terminators (LF, CR, U+0085, U+2028, U+2029),
# and '$' also matches before one terminator that ends the line.
LINE_PATTERN = (
    r"^(w[0-9]{3,4}) ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) "
    r'(?>.+? ")(?>(.+?) )(?>(.+?)" )(?>(.+?) ")(?>.+?" ")(?>(.+?)")(.*)$'
)

# The viewer id: digits right after the first occurrence of this key that is
# followed by a digit. A substring search over the whole path, case-sensitive.
VIEWER_PATTERN = r"opensocial_viewer_id=([0-9]+)"

# The owner of the page visited, found in the path like the viewer.
OWNER_PATTERN = r"opensocial_owner_id=([0-9]+)"

# Status and size of a response, where both are numbers.
RESPONSE_PATTERN = r"^([0-9]{3}) ([0-9]{1,12})$"

# Names of the six parts always kept, in the order of the line.
LINE_FIELDS = ("host", "date", "method", "path", "ua", "other")

# Status names of classified lines, in the order the checks apply.
STATUS_MALFORMED = "malformed"
STATUS_EMPTY_PATH = "empty_path"
STATUS_NO_VIEWER = "no_viewer"
STATUS_VIEWER_OVERFLOW = "viewer_overflow"
STATUS_ZERO_VIEWER = "zero_viewer"
STATUS_OK = "ok"
STATUSES = (
    STATUS_MALFORMED,
    STATUS_EMPTY_PATH,
    STATUS_NO_VIEWER,
    STATUS_VIEWER_OVERFLOW,
    STATUS_ZERO_VIEWER,
    STATUS_OK,
)

_SEP = "\n"


def line_pieces(value: Column, response: bool = False) -> Column:
    """The line rewritten to its six captures joined by newlines, then split.

    The pattern is evaluated once: a single ``regexp_replace`` rewrites a
    matching line to its captures followed by newlines, and ``split`` takes
    them apart. Use :func:`pieces_parse` to tell whether the line matched.
    With ``response``, the status and size text follows as a seventh part.
    """
    kept = "$1\n$2\n$3\n$4\n$6\n$7\n" + ("$5\n" if response else "")
    return F.split(F.regexp_replace(value, F.lit(LINE_PATTERN), F.lit(kept)), _SEP)


def pieces_parse(value: Column, pieces: Column) -> Column:
    """True when ``pieces`` (from :func:`line_pieces` of ``value``) came from a match.

    Captures can never hold a newline, because '.' does not match one, so a
    matching line yields at least seven pieces: six captures plus the
    unmatched tail, which is empty or one line terminator. A line that does
    not match is left unchanged; lines holding a newline anywhere before their
    last character cannot match and are ruled out, so an unchanged line
    yields at most two pieces.
    """
    inner_newline = F.instr(F.substring(value, 1, F.length(value) - 1), _SEP) > 0
    return F.coalesce(value.isNotNull() & ~inner_newline & (F.size(pieces) >= 7), F.lit(False))


def viewer_digits(path: Column) -> Column:
    """Digits after the first viewer key followed by a digit; '' when there is none."""
    return F.regexp_extract(path, VIEWER_PATTERN, 1)


def owner_of(path: Column) -> Column:
    """The page owner's id as a 32-bit integer: 0 when the path names none, NULL past 2147483647."""
    return viewer_of(viewer_id_of(F.regexp_extract(path, OWNER_PATTERN, 1)))


def viewer_id_of(digits: Column) -> Column:
    """Viewer id text as written in the path, or '0' when the path names none."""
    return F.when(digits == "", F.lit("0")).otherwise(digits)


def viewer_of(viewer_id: Column) -> Column:
    """The viewer id as a 32-bit integer; NULL when it exceeds 2147483647.

    Leading zeros are ignored ('007' is 7). ``try_cast`` never raises, so an
    overflowing id becomes NULL instead of failing the job under ANSI mode.
    """
    return viewer_id.try_cast("int")


def _without_leading_marks(path: Column) -> Column:
    return F.ltrim(path, F.lit("?"))


def page_of(path: Column) -> Column:
    """Text before the first '?' once leading '?' are dropped; '' for a path of only '?'."""
    return F.substring_index(_without_leading_marks(path), "?", 1)


def query_of(path: Column) -> Column:
    """Text after the page's '?' with its leading '?' dropped; '' when there is none.

    Together with :func:`page_of` this splits a path into at most two non-empty
    pieces at '?', treating a run of '?' as one separator; the second piece
    keeps any further '?' ('/a?b?c' gives '/a' and 'b?c').
    """
    rest = _without_leading_marks(path)
    cut = F.instr(rest, "?")
    after = rest.substr(cut + 1, F.length(rest))
    return F.when(cut > 0, _without_leading_marks(after)).otherwise(F.lit(""))


def line_status(parsed: Column, page: Column, digits: Column, viewer: Column) -> Column:
    """Why a line is dropped, or 'ok'; the first check that applies wins."""
    return (
        F.when(~parsed, F.lit(STATUS_MALFORMED))
        .when(page == "", F.lit(STATUS_EMPTY_PATH))
        .when(digits == "", F.lit(STATUS_NO_VIEWER))
        .when(viewer.isNull(), F.lit(STATUS_VIEWER_OVERFLOW))
        .when(viewer == 0, F.lit(STATUS_ZERO_VIEWER))
        .otherwise(F.lit(STATUS_OK))
    )
