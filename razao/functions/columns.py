"""Column expressions that clean and type the ERP extracts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Debit/credit labels of the ledger: code 'D' is a debit, 'C' a credit.
DEBIT_LABEL = "DÉBITO"
CREDIT_LABEL = "CRÉDITO"

ACCOUNT_CODE_TYPE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag_to_boolean(col: Column | str) -> Column:
    """0 is false, 1 is true, anything else (2, NULL, ...) is NULL. Not a boolean cast."""
    c = _c(col)
    return F.when(c == 0, F.lit(False)).when(c == 1, F.lit(True))


def signed_amount(side: Column | str, amount: Column | str) -> Column:
    """Credit 'C' keeps the amount, debit 'D' negates it, any other code gives NULL.

    The comparison is exact: lower case and blank codes are not recognized.
    """
    s, v = _c(side), _c(amount)
    return F.when(s == "C", v).when(s == "D", -v)


def debit_credit_label(side: Column | str) -> Column:
    """'D' -> 'DÉBITO', 'C' -> 'CRÉDITO', anything else NULL (case-sensitive)."""
    s = _c(side)
    return F.when(s == "D", F.lit(DEBIT_LABEL)).when(s == "C", F.lit(CREDIT_LABEL))


def same_branch_flag(entry_branch: Column | str, allocation_branch: Column | str) -> Column:
    """True when both branches are equal; false otherwise, also when either is NULL."""
    return F.coalesce(_c(entry_branch) == _c(allocation_branch), F.lit(False))


def minutes_to_time(minutes: Column | str) -> Column:
    """Whole minutes after midnight as 'HH:MM:SS' text; NULL stays NULL.

    Integer division, so 90 gives '01:30:00'. A value outside 0..1439 is not a
    time of day and fails the job instead of producing a wrong label.
    """
    m = _c(minutes)
    text = F.format_string("%02d:%02d:00", F.floor(m / 60).cast("int"), (m % 60).cast("int"))
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when((m < 0) | (m > 1439), F.raise_error(F.concat(F.lit("minutes outside 0..1439: "), m.cast("string"))))
        .otherwise(text)
    )


def cast_integer_key(col: Column | str, strict: bool = True) -> Column:
    """Text code to integer; surrounding spaces are ignored.

    Strict (the default) raises on text that is not an integer, as the ledger
    must not silently lose a cost center; ``strict=False`` gives NULL instead.
    """
    c = _c(col)
    return c.cast("int") if strict else c.try_cast("int")


def cast_numeric_key(col: Column | str) -> Column:
    """Account code (text or integer) as a whole number, ``decimal(38,0)``."""
    c = _c(col)
    return c.cast(ACCOUNT_CODE_TYPE)


def upper_text(col: Column | str) -> Column:
    """Unicode upper case without trimming or any other change."""
    return F.upper(_c(col))


def to_date(col: Column | str) -> Column:
    """Drop the time of day."""
    return _c(col).cast("date")


def month_start(col: Column | str) -> Column:
    """First day of the month as a date (NULL stays NULL)."""
    return F.trunc(_c(col).cast("date"), "month")
