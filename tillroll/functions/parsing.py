"""Parsing of exported text cells into typed values.

All functions return Column expressions built from Spark's own functions, so
cleaning stays inside whole-stage code generation.  ``try_cast`` yields null on
text that is not a number, which the cleaning rules treat as a failed rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of invoice timestamps in the exports: yyyy-MM-dd HH:mm:ss.
INVOICE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Text written for a missing cell when a text column is made non-null.
NULL_TEXT = "nan"

# Unicode white space stripped from both ends of descriptions: the characters
# Python's str.isspace accepts.  Tab, line feed, vertical tab, form feed,
# carriage return, the separators U+001C to U+001F, space, next line U+0085,
# no-break space U+00A0, Ogham space mark U+1680, en quad to hair space
# U+2000 to U+200A, line and paragraph separators U+2028 and U+2029, narrow
# no-break space U+202F, medium mathematical space U+205F and ideographic
# space U+3000.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Exact decimal value of a number written as text, null when it is not one."""
    return _col(c).try_cast("decimal(38,18)")


def parse_customer_id(c: str | Column) -> Column:
    """Integer part of a customer number such as ``20005.0``; null when missing or not a number."""
    return parse_number(c).cast("bigint")


def parse_quantity(c: str | Column) -> Column:
    """Whole number of units; null when missing or not an integer."""
    return _col(c).try_cast("bigint")


def parse_price(c: str | Column) -> Column:
    """Unit price as a finite double; null for missing, ``NaN``, infinite or malformed text."""
    value = _col(c).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def is_cancellation(invoice: str | Column) -> Column:
    """True when the invoice text starts with an upper-case ``C``; false for null."""
    return F.coalesce(_col(invoice).startswith("C"), F.lit(False))


def text_or_null_text(c: str | Column) -> Column:
    """The text, or ``nan`` when missing."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_TEXT))


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regular expression)."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def parse_invoice_timestamp(c: str | Column, *, strict: bool = True) -> Column:
    """Invoice time without zone.

    With ``strict`` a value that does not match the export format raises an
    error and fails the job; without it such values become null.
    """
    text = _col(c)
    # The pattern fixes the layout; the cast then parses it and rejects
    # impossible dates such as 2022-02-30.
    well_formed = text.rlike(INVOICE_DATE_PATTERN)
    parsed = F.when(well_formed, text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable invoice date: "), F.coalesce(text, F.lit("null")))),
    ).otherwise(parsed).cast("timestamp_ntz")


def invoice_day(c: str | Column) -> Column:
    """Calendar date of a well-formed invoice time, null otherwise."""
    return F.to_date(parse_invoice_timestamp(c, strict=False))


def int_or_fail(c: str | Column, what: str) -> Column:
    """Cast a long to int, failing the job when the value is outside the int range."""
    value = _col(c)
    out_of_range = (value > F.lit(2147483647)) | (value < F.lit(-2147483648))
    return F.when(out_of_range, F.raise_error(F.lit(f"{what} outside int range"))).otherwise(value).cast("int")
