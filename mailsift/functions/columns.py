"""Column expressions shared by the email operators.

Everything here builds a native Spark expression (regular expressions, string
and date functions), so it runs inside whole-stage code generation and never
calls back into Python.

Java's ``\\w`` and ``\\s`` are ASCII-only, while mail text is Unicode, so the
word and white-space classes below are spelled out with Unicode properties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() understands it.
WS = r"\t-\r\x1C-\x1F\x85\p{Z}"
# Unicode word characters: letters, digits and underscore.
WORD = r"\p{L}\p{N}_"

_STRIP_RE = rf"^[{WS}]+|[{WS}]+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(c, _STRIP_RE, "")


# --------------------------------------------------------------------------
# Addresses
# --------------------------------------------------------------------------

_ANGLE_RE = r"<([^\n>]*)>"
_ADDRESS_OK_RE = r"^[^@]+@[^@]+\.[^@]+"


def extract_address(c: Column) -> Column:
    """Text inside the first ``<...>`` pair on one line, else the stripped field.

    An empty pair gives the empty string (no fallback); NULL stays NULL.
    """
    return F.when(c.rlike(_ANGLE_RE), F.regexp_extract(c, _ANGLE_RE, 1)).otherwise(strip_ws(c))


def address_ok(addr: Column) -> Column:
    """Loose, start-anchored ``x@y.z`` test; text may follow the match."""
    return addr.rlike(_ADDRESS_OK_RE)


def address_domain(addr: Column) -> Column:
    """Text after the last '@', NULL when there is none."""
    return F.when(addr.contains("@"), F.substring_index(addr, "@", -1))


# --------------------------------------------------------------------------
# Mail dates
# --------------------------------------------------------------------------

# English month abbreviations, in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_HEADER_DATE_RE = (
    rf"^[{WS}]*(?:[A-Za-z]+,[{WS}]*)?(\d{{1,2}})[{WS}]+([A-Za-z]{{3}})[{WS}]+(\d{{4}})"
    rf"[{WS}]+(\d{{2}}):(\d{{2}}):(\d{{2}})[{WS}]*([+-]\d{{4}}|GMT|UTC|UT)"
    rf"(?:[{WS}]*\([^)]*\))?[{WS}]*$"
)
_ISO_DATE_RE = (
    rf"^[{WS}]*(\d{{4}})-(\d{{2}})-(\d{{2}})T(\d{{2}}):(\d{{2}}):(\d{{2}})(Z|[+-]\d{{2}}:\d{{2}})[{WS}]*$"
)
_DAY_ONLY_RE = rf"^[{WS}]*(\d{{4}})-(\d{{2}})-(\d{{2}})[{WS}]*$"


def _instant(y, mo, d, h, mi, s, offset_seconds) -> Column:
    """UTC instant of a wall-clock reading with a fixed offset; NULL when impossible."""
    local = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    valid = (s.cast("int") <= 59) & (h.cast("int") <= 23) & (mi.cast("int") <= 59)
    return F.when(valid & local.isNotNull(),
                  F.timestamp_seconds(F.unix_seconds(local) - offset_seconds))


def parse_mail_date(c: Column) -> Column:
    """Parse a mail date string to a timestamp (UTC instant), NULL when it does not parse.

    Accepted forms:
      * mail header ``[Wkd,] d MMM yyyy HH:mm:ss (+hhmm|-hhmm|GMT|UT|UTC) [(comment)]``;
        the weekday is ignored even when wrong;
      * ISO 8601 ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or ``+hh:mm``/``-hh:mm``;
      * ``yyyy-MM-dd``, meaning midnight UTC.
    """
    def header(g: Column) -> Column:
        month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(g[1])).cast("int")
        zone = g[6]
        offset = F.when(zone.rlike(r"^[+-]"),
                        F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
                        * (F.substring(zone, 2, 2).cast("int") * 3600
                           + F.substring(zone, 4, 2).cast("int") * 60)).otherwise(F.lit(0))
        return _instant(g[2].cast("int"), F.nullif(month, F.lit(0)), g[0].cast("int"),
                        g[3].cast("int"), g[4].cast("int"), g[5].cast("int"), offset)

    def iso(g: Column) -> Column:
        zone = g[6]
        offset = F.when(zone == "Z", F.lit(0)).otherwise(
            F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
            * (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 5, 2).cast("int") * 60))
        return _instant(*[g[k].cast("int") for k in range(6)], offset)

    def day(g: Column) -> Column:
        return _instant(*[g[k].cast("int") for k in range(3)], F.lit(0), F.lit(0), F.lit(0), F.lit(0))

    def parsed(pattern: str, groups: int, instant) -> Column:
        # All groups come from one match, and the array holds them for every use in ``instant``.
        fields = F.split(F.regexp_replace(c, pattern, "|".join(f"${k}" for k in range(1, groups + 1))), r"\|")
        return F.transform(F.array(fields), instant)[0]

    return (F.when(c.rlike(_HEADER_DATE_RE), parsed(_HEADER_DATE_RE, 7, header))
            .when(c.rlike(_ISO_DATE_RE), parsed(_ISO_DATE_RE, 7, iso))
            .when(c.rlike(_DAY_ONLY_RE), parsed(_DAY_ONLY_RE, 3, day)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


# --------------------------------------------------------------------------
# Bodies
# --------------------------------------------------------------------------

_LINK_RE = rf"(?:https?://|www\.)[^{WS}]*"
_HASHTAG_RE = rf"#[{WORD}]+"
_MENTION_RE = rf"@[{WORD}]+"
_OTHER_RE = rf"[^{WORD}{WS}.,!?]"


def sanitize_body(c: Column) -> Column:
    """Delete links, then hashtags, then mentions, then every character that is not a
    word character, white space or one of ``. , ! ?``. Nothing else changes."""
    out = F.regexp_replace(c, _LINK_RE, "")
    out = F.regexp_replace(out, _HASHTAG_RE, "")
    out = F.regexp_replace(out, _MENTION_RE, "")
    return F.regexp_replace(out, _OTHER_RE, "")


def is_ascii(c: Column) -> Column:
    """True when no code point exceeds 127."""
    return ~c.rlike(r"[^\x00-\x7F]")


def word_count(body: Column) -> Column:
    """Number of U+0020 spaces plus one; other white space does not split."""
    return (F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit(""))) + 1).cast("int")


def attachment_count(att: Column) -> Column:
    """Number of attachments, a NULL list counting 0."""
    return F.coalesce(F.array_size(att), F.lit(0)).cast("int")


# --------------------------------------------------------------------------
# Seeded hashing for samples
# --------------------------------------------------------------------------

def seeded_hash(key: Column, seed: int) -> Column:
    """Unsigned integer of the first 8 hex digits of md5('<seed>:<key>').

    It depends only on the row's key, so a sample built on it is the same
    whatever the partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
