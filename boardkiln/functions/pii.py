"""Personal-data rules: header keywords and two value patterns.

The patterns are written with explicit Unicode classes because Java's ``\\w`` and ``\\d``
are ASCII-only and would miss Hangul addresses and full-width digits.  Neither
pattern can match a comma, quote or line feed, so scanning a CSV line by line finds
exactly what scanning the whole text finds.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header keywords that mark a column as personal data, matched as plain substrings of
# the lower-cased header: member or customer ids, names, phone numbers, e-mail,
# addresses, birth dates and device or advertising ids.
KEYWORDS = [
    "user_id", "userid", "회원id", "회원 id", "고객id", "이름", "성명", "name", "전화", "휴대폰",
    "phone", "mdn", "이메일", "email", "주소", "address", "생년", "birth", "advertising_id", "idfa",
    "appsflyer_id", "udid",
]

# Korean mobile number: 01 and a carrier digit, then 3-4 and 4 digits of any script,
# each group optionally preceded by a hyphen or space.  No boundaries on purpose.
PHONE = r"01[016789][- ]?\p{Nd}{3,4}[- ]?\p{Nd}{4}"

# E-mail address: local part, @, domain label, dot, rest of the domain; letters and
# numbers of any script.  A match may only start where the previous character cannot
# belong to an address, or where the previous match ended (\G).  This gives the same
# leftmost, non-overlapping matches as a scan trying every start position, without
# re-scanning long runs of address characters from each position.
EMAIL = r"(?:\G|(?<![\p{L}\p{N}_.+-]))[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[\p{L}\p{N}_.]+"

RULES = {"phone": PHONE, "email": EMAIL}

ELLIPSIS = "…"


def first_match(col: Column, pattern: str) -> Column:
    """Leftmost (and, for these patterns, longest) match, or null."""
    m = F.regexp_extract(col, pattern, 0)
    return F.when(col.rlike(pattern), m)


def count_matches(col: Column, pattern: str) -> Column:
    """Non-overlapping matches, leftmost first."""
    return F.regexp_count(col, F.lit(pattern))


def masked(col: Column) -> Column:
    """The first six characters of a match followed by an ellipsis; never the whole value."""
    return F.when(col.isNotNull(), F.concat(F.substring(col, 1, 6), F.lit(ELLIPSIS)))


def header_keywords(header: Column) -> Column:
    """Array of the keywords found in the lower-cased header, in list order."""
    low = F.lower(header)
    return F.filter(F.array(*[F.lit(k) for k in KEYWORDS]), lambda k: F.contains(low, k))


def lines_hit(text: Column, pattern: str) -> Column:
    """Number of lines of ``text`` holding a match (0 for an empty text)."""
    return F.when(text == "", F.lit(0)).otherwise(
        F.size(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(pattern)))
    ).cast("bigint")
