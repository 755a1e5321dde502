"""Parsing and rounding expressions for raw, hand-typed export text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuecast.config import DEFAULT_CHANNEL_CODES

# A decimal number: optional sign, digits with an optional point and fraction (or a
# fraction alone), optional exponent. Thousands separators and words do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
US_DAY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around raw text: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike plain ``trim``)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def parse_decimal(c: Column | str) -> Column:
    """The trimmed text read as a decimal number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def day_from_text(c: Column | str, what: str = "call_date") -> Column:
    """The day in the first 10 characters (``YYYY-MM-DD``); the job fails on anything else."""
    text = _col(c)
    head = F.substring(text, 1, 10)
    day = F.when(head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))
    error = F.concat(F.lit(f"{what} does not start with a valid date: "), F.coalesce(text, F.lit("NULL")))
    # coalesce reads the day once; a test for NULL in front would read it twice.
    return F.coalesce(day, F.raise_error(error).cast("date"))


def event_day(c: Column | str) -> Column:
    """An ISO day, optionally followed by a time after a space or ``T``, or ``MM/DD/YYYY``; else NULL."""
    t = _col(c)
    return (
        F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(t.rlike(US_DAY_PATTERN), F.try_to_date(t, "MM/dd/yyyy"))
    )


def segment_code(
    channel: Column | str,
    country: Column | str,
    channel_codes: Mapping[str, str] = DEFAULT_CHANNEL_CODES,
) -> Column:
    """``COUNTRY-CH-LANG`` for a raw channel and country; NULL where the row is dropped.

    The country is split at its first hyphen; the language defaults to EN. A NULL,
    blank or ``ALL`` country, or a channel outside ``channel_codes``, gives NULL.
    """
    codes = F.create_map(*[F.lit(part) for pair in channel_codes.items() for part in pair])
    place = F.upper(strip_ws(country))
    hyphen = F.instr(place, "-")
    lang = F.when(hyphen > 0, F.substring(place, hyphen + 1, F.length(place))).otherwise("EN")
    # A channel without a code makes the whole text NULL.
    code = F.concat(F.substring_index(place, "-", 1), F.lit("-"), codes[F.upper(strip_ws(channel))], F.lit("-"), lang)
    return F.when((place != "") & (place != "ALL"), code)


def header_segment_code(header: str) -> str:
    """The segment code a spreadsheet header stands for: trimmed, upper-cased, ``_`` read as ``-``."""
    return header.strip().upper().replace("_", "-")


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even at ``digits`` places, as NumPy does (``rint`` of the scaled value).

    The scaled value is first snapped to 6 decimals, so a value that is a tie up to
    summation-order noise (0.5000000000000001) rounds as the exact tie would.
    """
    scale = 10.0**digits
    x = _col(c) * F.lit(scale) if digits else _col(c)
    snapped = F.round(x, 6)
    return F.rint(snapped) / F.lit(scale) if digits else F.rint(snapped)


def weekday_of(c: Column | str) -> Column:
    """Weekday with Monday = 0."""
    return F.weekday(_col(c))
