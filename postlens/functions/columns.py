"""Column builders: parsing of raw CSV text, labels, calendar fields and rounding.

Each function returns a ``pyspark.sql.Column`` built only from Spark's own
expressions, so it stays inside whole-stage code generation and never calls
Python per row. Parsing never raises under ANSI mode: bad input becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Languages kept by the cleaning jobs and their display labels.
KEPT_LANGUAGES = ("en", "ru")
LANGUAGE_LABELS = {"en": "English", "ru": "Russian"}

# Screen names longer than this are hashed (anonymised) accounts.
MAX_REAL_NAME_LENGTH = 15

# Prefix of readable aliases given to hashed accounts.
ALIAS_PREFIX = "ANON"

# Release file names: a leading "hashed_" and a trailing
# "_tweets_csv_hashed.csv" or "_tweets_csv_hashed_<digits>.csv" are removed
# to get the release label shared by all shards of one release.
RELEASE_PREFIX_PATTERN = r"^hashed_"
RELEASE_SUFFIX_PATTERN = r"_tweets_csv_hashed(_[0-9]+)?\.csv$"

INTEGER_TEXT = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LEADING_MINUTE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_text(c: Column | str) -> Column:
    """True when a raw text value is NULL, or empty or ``NA`` after trimming."""
    t = F.trim(_col(c))
    return t.isNull() | (t == "") | (t == "NA")


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with empty and ``NA`` turned into NULL (free-text fields)."""
    t = F.trim(_col(c))
    return F.when(~missing_text(c), t)


def parse_count(c: Column | str) -> Column:
    """Integer text (optional minus sign and ASCII digits, spaces trimmed) as bigint.

    Anything else - empty, ``NA``, ``12.5``, values beyond 64 bits - is NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_date(c: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` calendar date, else NULL."""
    t = _col(c)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def leading_minute_text(c: Column | str) -> Column:
    """The leading ``yyyy-MM-dd HH:mm`` of a time string, or NULL if it has none."""
    t = F.regexp_extract(_col(c), LEADING_MINUTE_TIME, 1)
    return F.when(t != "", t)


def parse_post_time(c: Column | str) -> Column:
    """Zone-free post time from the leading ``yyyy-MM-dd HH:mm``; seconds are ignored.

    The value is never shifted by a time zone, so a wall-clock time that falls
    in a daylight-saving gap keeps its digits. Impossible dates are NULL.
    """
    return leading_minute_text(c).try_cast("timestamp_ntz")


def post_date(ts: Column | str) -> Column:
    """Calendar day of a zone-free timestamp."""
    return _col(ts).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the month."""
    return F.trunc(_col(d), "month")


def quarter_start(d: Column | str) -> Column:
    """First day of the calendar quarter."""
    return F.trunc(_col(d), "quarter")


def is_kept_language(c: Column | str, languages: Sequence[str] = KEPT_LANGUAGES) -> Column:
    """Exact membership of the post language in the kept set (NULL counts as not kept)."""
    return F.coalesce(_col(c).isin(*languages), F.lit(False))


def name_type(name: Column | str, max_len: int = MAX_REAL_NAME_LENGTH) -> Column:
    """``REAL`` for screen names of at most ``max_len`` characters, else ``ANON`` (NULL too)."""
    return F.when(F.length(_col(name)) <= max_len, "REAL").otherwise("ANON")


def is_hashed_name(name: Column | str, max_len: int = MAX_REAL_NAME_LENGTH) -> Column:
    """True for hashed screen names: longer than ``max_len`` characters, or NULL."""
    return name_type(name, max_len) == "ANON"


def alias_label(number: Column | str, prefix: str = ALIAS_PREFIX) -> Column:
    """Readable alias such as ``ANON-17`` (unpadded)."""
    return F.concat(F.lit(prefix + "-"), _col(number).cast("string"))


def dataset_from_filename(name: Column | str) -> Column:
    """Release label of a file: the name without ``hashed_`` and the release suffix."""
    stripped = F.regexp_replace(_col(name), RELEASE_PREFIX_PATTERN, "")
    return F.regexp_replace(stripped, RELEASE_SUFFIX_PATTERN, "")


def bilingual_label(first_language: Column | str, last_language: Column | str) -> Column:
    """``Bilingual`` when an account wrote in more than one kept language, else ``One Language``.

    The arguments are the first and the last of its languages by code.
    """
    return F.when(_col(first_language) != _col(last_language), "Bilingual").otherwise("One Language")


def account_class(user_name: Column | str) -> Column:
    """``Anonymous users`` for names starting with ``ANON`` (case-sensitive), else ``Named users``.

    A real handle that happens to start with ``ANON`` is counted as anonymous,
    as the reports do.
    """
    return F.when(_col(user_name).startswith(ALIAS_PREFIX), "Anonymous users").otherwise(
        "Named users"
    )


def language_label(code: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Replace a language code by its display label; other codes pass unchanged."""
    labels = labels or LANGUAGE_LABELS
    c = _col(code)
    out = c
    for k, v in labels.items():
        out = F.when(c == k, F.lit(v)).otherwise(out)
    return out


def total_interactions(*counts: Column | str) -> Column:
    """Quotes + replies + likes + retweets of one post, a missing count counting as 0."""
    cols = counts or ("quote_count", "reply_count", "like_count", "retweet_count")
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(_col(c), F.lit(0).cast("bigint"))
    return total


def percent_even(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """Percentage rounded half-to-even (1 of 32 gives 3.12)."""
    return F.bround(F.try_divide(_col(part).cast("double"), _col(whole)) * 100.0, digits)


def round_even(c: Column | str, digits: int) -> Column:
    """Round half-to-even; negative ``digits`` round to tens, hundreds, ..."""
    return F.bround(_col(c), digits)


def format_thousands(c: Column | str, decimals: int) -> Column:
    """Number as text with comma thousands separators and a fixed number of decimals."""
    return F.format_number(_col(c).cast("double"), decimals)


def format_plain(c: Column | str) -> Column:
    """Number as plain text without separators or trailing zeros (``67``, ``28.5``).

    Built from Spark's decimal rendering so that it never switches to
    scientific notation for large values.
    """
    x = _col(c).cast("double")
    as_int = F.when((x == F.floor(x)) & (F.abs(x) < 1e18), F.floor(x).cast("bigint").cast("string"))
    dec = F.format_number(x, 10)
    dec = F.regexp_replace(dec, ",", "")
    dec = F.regexp_replace(dec, r"0+$", "")
    dec = F.regexp_replace(dec, r"\.$", "")
    return F.coalesce(as_int, dec)


def null_safe_key(*cols: Column | str) -> list[Column]:
    """Columns plus NULL markers, so that a hash tells ``(a, NULL)`` from ``(NULL, a)``."""
    out: list[Column] = []
    for c in cols:
        out.append(_col(c))
        out.append(_col(c).isNull())
    return out
