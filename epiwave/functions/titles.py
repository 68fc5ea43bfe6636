"""Page-title cleaning for the hourly page-count dumps, as Column expressions.

A raw title is percent-encoded. Cleaning decodes it once (``+`` becomes a space,
malformed escapes stay as text, invalid UTF-8 becomes U+FFFD), cuts it at the
first ``#``, applies the drop rules below to that decoded text, and finally
decodes a second time and lowercases to get the canonical title. The second
decoding merges double-encoded spellings (``Flu%2520shot`` -> ``flu shot``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespaces whose pages are not articles: a title starting with one of these
# followed by ':' is dropped.
NAMESPACES = (
    "Media", "Special", "Talk", "User", "User_talk", "Project", "Project_talk",
    "File", "File_talk", "MediaWiki", "MediaWiki_talk", "Template", "Template_talk",
    "Help", "Help_talk", "Category", "Category_talk", "Portal", "Wikipedia",
    "Wikipedia_talk",
)

# File-name endings of titles that are images or other files, matched after a '.'.
FILE_EXTENSIONS = ("jpg", "gif", "png", "JPG", "GIF", "PNG", "txt", "ico", "svg")

# Exact titles that are never counted: error pages, the front page and the like.
BLOCKED_TITLES = ("404_error/", "Main_Page", "Hypertext_Transfer_Protocol", "Favicon.ico", "Search")

NAMESPACE_PATTERN = "^(?:" + "|".join(NAMESPACES) + "):"
LOWERCASE_PATTERN = "^[a-z]"
FILE_PATTERN = r"\.(?:" + "|".join(FILE_EXTENSIONS) + r")\z"
# The historical pattern: no escaped dot and no end anchor, so any title holding
# e.g. "ico" after its first character ("Mexico") is treated as a file.
LOOSE_FILE_PATTERN = r"^[^\n]+(?:" + "|".join(FILE_EXTENSIONS) + ")"

# Reasons a title is dropped, in the order the rules are tried.
DROP_REASONS = ("namespace", "lowercase", "file", "space", "blocked")

_MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_title(title) -> Column:
    """Percent-decode as UTF-8 with ``+`` as space, leaving malformed escapes as text.

    Most titles hold neither ``%`` nor ``+``; they are returned as they are,
    without running the escape repair or the decoder.
    """
    c = _col(title)
    has_escape = c.contains("%")
    repaired = F.when(has_escape, F.regexp_replace(c, _MALFORMED_ESCAPE, "%25")).otherwise(c)
    return F.when(has_escape | c.contains("+"), F.url_decode(repaired)).otherwise(c)


def strip_anchor(title) -> Column:
    """Cut a title at its first ``#``."""
    return F.substring_index(_col(title), "#", 1)


def clean_title(raw_title) -> Column:
    """First decoding and anchor cut: the text the drop rules look at."""
    return strip_anchor(decode_title(raw_title))


def canonical_title(cleaned, decode_twice: bool = True) -> Column:
    """Canonical title of a cleaned title: decoded a second time, Unicode lowercase."""
    c = _col(cleaned)
    return F.lower(decode_title(c) if decode_twice else c)


def drop_reason(cleaned, loose_file_rule: bool = False) -> Column:
    """Name of the first drop rule a cleaned title matches, or NULL when it is kept."""
    c = _col(cleaned)
    file_rule = LOOSE_FILE_PATTERN if loose_file_rule else FILE_PATTERN
    return (
        F.when(c.rlike(NAMESPACE_PATTERN), F.lit("namespace"))
        .when(c.rlike(LOWERCASE_PATTERN), F.lit("lowercase"))
        .when(c.rlike(file_rule), F.lit("file"))
        .when(c.contains(" "), F.lit("space"))
        .when(c.isin(*BLOCKED_TITLES), F.lit("blocked"))
    )


def is_kept_title(cleaned, loose_file_rule: bool = False) -> Column:
    """True when a cleaned title passes every drop rule (an empty title passes)."""
    return drop_reason(cleaned, loose_file_rule).isNull()


def series_article_name(series) -> Column:
    """Article name of an hourly series column such as ``en-Influenza``.

    Drops the three-character project prefix and lowercases; names shorter than
    three characters (a bare project total such as ``en``) stay as they are.
    """
    s = _col(series)
    return F.when(F.length(s) >= 3, F.lower(F.substring(s, 4, 1 << 30))).otherwise(s)


def strip_line(text) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(_col(text), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
