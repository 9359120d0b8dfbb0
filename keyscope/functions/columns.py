"""Column expressions for keys, prefixes, scans and rendering.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyscope.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_key(line: Column | str) -> Column:
    """The key after a line's leading timestamp, or '' when there is none."""
    return F.regexp_extract(_col(line), P.JVM_KEY_PATTERN, 1)


def extract_key(line: Column | str) -> Column:
    """The key after a line's leading timestamp, or null when there is none.

    The JVM returns an empty string when the pattern does not match; that
    becomes null, so a key is never empty.
    """
    return F.nullif(F.regexp_extract(_col(line), P.JVM_KEY_PATTERN, 1), F.lit(""))


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of whitespace."""
    return _col(line).rlike(P.BLANK_PATTERN)


def strip_trailing_whitespace(line: Column | str) -> Column:
    """Remove the trailing whitespace run; leading whitespace stays."""
    return F.rtrim(_col(line), F.lit(P.WHITESPACE_CHARS))


def starts_with(text: Column | str, prefix: Column | str | None) -> Column:
    """Literal, case-sensitive, code-point prefix test.

    '' matches every non-null text and a null prefix matches nothing.
    ``startswith`` compares UTF-8 bytes, which for valid text is the same as
    comparing code points, and never treats '_' or '%' as wildcards.
    """
    if prefix is None:
        return F.lit(None).cast("boolean")
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return _col(text).startswith(p)


def written_day(line: Column | str) -> Column:
    """The first ten characters of a line, where a keyed line has its date."""
    return F.substring(_col(line), 1, 10)


def written_time(line: Column | str) -> Column:
    """A line's timestamp as written, with one space between date and time; '' without one."""
    return F.regexp_replace(F.regexp_extract(_col(line), P.HEADER, 0), P.WS + "+", " ")


def written_between(line: Column | str, since: str, until: str) -> Column:
    """Whether a line's timestamp lies at or after ``since`` and before ``until``.

    Times are compared as text, as ``written_time`` gives them. They begin
    with a whole day and may end anywhere behind it, such as '2024-01-18 10'.
    Lines without a timestamp are outside. Days are first compared by the line
    itself, so a reader that knows the range of lines in a file can skip it.
    """
    if min(len(since), len(until)) < 10:
        raise ValueError("a time begins with a whole day, such as 2024-01-18")
    line, time = _col(line), written_time(line)
    behind_last_day = until[:9] + chr(ord(until[9]) + 1)
    return ((line >= since[:10]) & (line < behind_last_day)
            & (time >= since) & (time < until))


def after_header(line: Column | str) -> Column:
    """The line with its leading header removed; unchanged without one.

    The header is the date, time and fraction run; what follows starts with
    the whitespace that separates it from the key. ``header_matched`` tells
    whether a header was there. Evaluate it once per row (see
    ``with_computed_once``), as it is referenced more than once.
    """
    line = _col(line)
    return F.regexp_replace(line, P.HEADER, "")


def header_matched(line: Column | str, tail: Column) -> Column:
    """Whether ``after_header`` removed a header from ``line``."""
    return F.length(tail) < F.length(_col(line))


def leading_gap(tail: Column) -> Column:
    """The whitespace run at the start of ``tail`` ('' when none)."""
    return F.regexp_extract(tail, P.LEADING_WS_PATTERN, 0)


def rest_after(tail: Column, gap: Column) -> Column:
    """``tail`` without its leading ``gap``."""
    return F.substring(tail, F.length(gap) + 1, 1 << 30)


def scan_match_columns(gap: Column, rest: Column, lead: Column,
                       body: Column) -> Column:
    """Whether ``header, whitespace+, prefix`` matches a split line.

    ``lead`` is the prefix's leading whitespace and ``body`` the rest of it;
    the caller has already checked that ``rest`` starts with ``body``. The
    whitespace run after the header (the gap) may give up characters to a
    prefix that itself starts with whitespace. With ``m`` leading whitespace
    characters in the prefix:

    * ``m == 0``: any gap will do ('' matches any header);
    * the prefix has text after its whitespace: the gap is longer than ``m``
      and ends with the prefix's whitespace;
    * the prefix is only whitespace: it occurs in the gap after its first
      character.
    """
    m = F.length(lead)
    return (F.when(m == 0, gap.isNotNull())
            .when(F.length(body) > 0, (F.length(gap) > m) & gap.endswith(lead))
            .otherwise(F.instr(F.substring(gap, 2, 1 << 30), lead) > 0))


def split_prefix(prefix: Column | str) -> tuple[Column, Column]:
    """Split prefixes into (leading whitespace, remainder) columns."""
    prefix = _col(prefix)
    body = F.regexp_replace(prefix, P.LEADING_WS_PATTERN, "")
    lead = F.substring(prefix, 1, F.length(prefix) - F.length(body))
    return lead, body


def scan_line_pattern(prefix: str) -> str:
    """Anchored regex for ``header, whitespace+, prefix`` as one pattern."""
    return P.HEADER + P.WS + "+" + P.regex_literal(prefix)


def render_line(ts: Column | str, key: Column | str,
                message: Column | str) -> Column:
    """Render a record as a log line.

    Millisecond timestamp (finer digits dropped, not rounded), two spaces, the
    key padded with spaces to at least 35 code points and never cut, two
    spaces, the message. Null key or message render as empty text.
    """
    key = F.coalesce(_col(key), F.lit(""))
    # The text of a timestamp without a zone is the same in every session.
    seconds = F.substring_index(_col(ts).cast("string"), ".", 1)
    digits = F.substring(_col(ts).cast("string"), F.length(seconds) + 2, F.lit(3))
    padded = F.rpad(key, F.greatest(F.lit(35), F.length(key)), " ")
    return F.concat_ws(
        "  ",
        F.concat(seconds, F.lit("."), F.rpad(digits, 3, "0")),
        padded,
        F.coalesce(_col(message), F.lit("")),
    )


def bracket_tag(line: Column | str) -> Column:
    """The text between the first '[' and the next ']', or ''.

    A line without '[', without a later ']', or with '[]' gives '', which a
    key rule treats as no key.
    """
    return F.regexp_extract(_col(line), P.BRACKET_TAG_PATTERN, 1)
