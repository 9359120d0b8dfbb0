"""The key and prefix rules for one line at a time, as test models.

Lines are read character by character, so the models share no pattern with the
library. Digits and whitespace are those of Unicode.
"""

from __future__ import annotations


def _skip(line: str, at: int, wanted) -> int:
    """The first place from ``at`` on whose character is not ``wanted``."""
    while at < len(line) and wanted(line[at]):
        at += 1
    return at


def _shaped(line: str, at: int, shape: str) -> bool:
    """Whether ``line`` has digits for the zeros of ``shape`` and its other signs."""
    part = line[at:at + len(shape)]
    return len(part) == len(shape) and all(
        c.isdecimal() if s == "0" else c == s for c, s in zip(part, shape))


def header_end(line: str) -> int | None:
    """Where the leading date, time and fraction end, if there are any."""
    time = _skip(line, len("0000-00-00"), str.isspace)
    if (not _shaped(line, 0, "0000-00-00") or time == len("0000-00-00")
            or not _shaped(line, time, "00:00:00")):
        return None
    return _skip(line, time + len("00:00:00"), lambda c: c == "." or c.isdecimal())


def key_of(line: str) -> str | None:
    """The token after the header and the whitespace behind it."""
    end = header_end(line)
    if end is None:
        return None
    start = _skip(line, end, str.isspace)
    stop = _skip(line, start, lambda c: not c.isspace())
    return line[start:stop] if end < start < stop else None


def matches(key: str | None, prefix: str | None) -> bool:
    return bool(key) and prefix is not None and key[:len(prefix)] == prefix


def scan_matches(line: str, prefix: str | None) -> bool:
    """Header, at least one whitespace character, then the prefix literally."""
    end = header_end(line)
    if end is None or prefix is None:
        return False
    gap = _skip(line, end, str.isspace)
    return any(line[at:at + len(prefix)] == prefix for at in range(end + 1, gap + 1))


def is_blank(line: str) -> bool:
    return _skip(line, 0, str.isspace) == len(line)
