"""Column expressions built from Spark's own functions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that every missing measure is one kind of missing."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def date_key(d: str | Column) -> Column:
    """yyyymmdd integer key of a date; sorts in date order."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: str | Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(col_(d), "MMMM")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(col_(d), "EEEE")


def split_token(c: str | Column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) token of ``c`` split on a literal separator.

    A missing token is NULL ('abc' has no second '@' token; 'a@b@c' gives 'b').
    """
    import re
    return F.get(F.split(col_(c), re.escape(sep)), index)


def age_group(age: str | Column) -> Column:
    """Right-closed age bands: (-1,17] Child, (17,30] Young Adult,
    (30,60] Adult, (60,200] Senior; anything else, NULL included, is NULL."""
    a = col_(age)
    return (F.when((a > -1) & (a <= 17), "Child")
             .when((a > 17) & (a <= 30), "Young Adult")
             .when((a > 30) & (a <= 60), "Adult")
             .when((a > 60) & (a <= 200), "Senior"))


def hash_unit(text: Column) -> Column:
    """Repeatable uniform number in [0, 1) from text: the first eight hex
    digits of its MD5 read as an unsigned integer, divided by 2^32.

    It depends only on the text, never on partitioning or row order."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0


def is_decimal_text(c: str | Column) -> Column:
    """Text that parses as a plain decimal number after trimming."""
    return F.trim(col_(c)).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def parse_decimal_text(c: str | Column) -> Column:
    """Trimmed text as a double; NULL when it is not a plain number."""
    t = F.trim(col_(c))
    return F.when(is_decimal_text(t), t.try_cast("double"))


def email_syntax_ok(email: str | Column) -> Column:
    """A stated subset of RFC 5322: exactly one '@' with non-empty sides, no
    white space in either part, and a '.' inside the domain that is neither
    its first nor its last character. Unicode letters are allowed."""
    e = col_(email)
    domain = F.substring_index(e, "@", -1)
    return (e.isNotNull() & e.rlike(r"(?U)^[^@\s]+@[^@\s]+\z")
            & domain.rlike(r"^.+\..+$"))
