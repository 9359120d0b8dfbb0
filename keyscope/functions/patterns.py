"""Regular-expression building blocks shared by every key rule.

The patterns are written in the subset of syntax that both the JVM regex
engine (which Spark runs) and RE2 (which DuckDB runs) read the same way, so
the SQL checks in this package can restate a query with the very same text.
"""

from __future__ import annotations

# The 29 code points that count as whitespace: tab to carriage return,
# U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000. These are exactly the characters for
# which Python's str.isspace() is true.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex character class, and its complement.
WS = (
    r"[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
NON_WS = "[^" + WS[1:]

# Any Unicode decimal digit.
DIGIT = r"\p{Nd}"

# Whitespace other than a space, for the JVM alone: printable ASCII is ruled out
# first, by one comparison.
JVM_OTHER_WS = "[[^ -~]&&" + WS + "]"

# A log header at the very start of a line: a date as 4-2-2 digits,
# whitespace, a time as 2:2:2 digits, then any run of dots and digits
# (fractions of a second). The date is matched by shape and never checked.
HEADER = (
    rf"^{DIGIT}{{4}}-{DIGIT}{{2}}-{DIGIT}{{2}}{WS}+"
    rf"{DIGIT}{{2}}:{DIGIT}{{2}}:{DIGIT}{{2}}[.{DIGIT}]*"
)

# The key is the run of non-whitespace after the header and its whitespace.
KEY_PATTERN = HEADER + WS + "+(" + NON_WS + "+)"

# The same for the JVM alone. Most characters are printable ASCII, and the union
# of classes accepts those at once instead of trying every kind of whitespace.
JVM_KEY_PATTERN = HEADER + WS + "+([!-~" + NON_WS + "]+)"

# The hour of a line's header, as written.
HOUR_PATTERN = rf"^{DIGIT}{{4}}-{DIGIT}{{2}}-{DIGIT}{{2}}{WS}+({DIGIT}{{2}})"

# A line that holds nothing but whitespace (or nothing at all).
BLANK_PATTERN = "^" + WS + r"*\z"

# The trailing whitespace run of a line.
TRAILING_WS_PATTERN = WS + r"+\z"

# The leading whitespace run of a string.
LEADING_WS_PATTERN = "^" + WS + "+"

# Bracketed tag rule: the text between the first '[' and the next ']'.
BRACKET_TAG_PATTERN = r"^[^\[]*\[([^\]]*)\]"


def regex_literal(text: str) -> str:
    """Escape ``text`` so a JVM or RE2 pattern matches it literally.

    ASCII punctuation, spaces and control characters get a backslash or a
    hex escape; letters, digits and non-ASCII characters are never special and
    stay as they are.
    """
    out = []
    for ch in text:
        code = ord(ch)
        if ch.isascii() and ch.isalnum():
            out.append(ch)
        elif code < 0x20 or code == 0x7F:
            out.append("\\x{%x}" % code)
        elif ch.isascii():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def sql_literal(text: str) -> str:
    """Quote ``text`` as a standard SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def render_sql(template: str) -> str:
    """Replace ``$NAME$`` markers with the quoted pattern of that name."""
    names = ("KEY_PATTERN", "HOUR_PATTERN", "BLANK_PATTERN", "TRAILING_WS_PATTERN",
             "LEADING_WS_PATTERN", "BRACKET_TAG_PATTERN", "HEADER", "WS", "NON_WS")
    out = template
    for name in names:
        out = out.replace(f"${name}$", sql_literal(globals()[name]))
    return out
