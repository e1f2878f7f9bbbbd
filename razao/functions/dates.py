"""Calendar functions for the daily date dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Portuguese month abbreviations, January to December, as shown in month labels.
MONTH_ABBREVIATIONS = ["JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ"]

# Portuguese month names without accents, January to December.
MONTH_NAMES = [
    "JANEIRO", "FEVEREIRO", "MARCO", "ABRIL", "MAIO", "JUNHO",
    "JULHO", "AGOSTO", "SETEMBRO", "OUTUBRO", "NOVEMBRO", "DEZEMBRO",
]

# Portuguese weekday names without accents, Sunday to Saturday.
WEEKDAY_NAMES = ["DOMINGO", "SEGUNDA", "TERCA", "QUARTA", "QUINTA", "SEXTA", "SABADO"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _pick(values: list[str], one_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), one_based_index)


def semester(d: Column | str) -> Column:
    """1 for January to June, else 2."""
    return F.when(F.month(_c(d)) <= 6, F.lit(1)).otherwise(F.lit(2))


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number (the calendar year is kept separately)."""
    return F.weekofyear(_c(d))


def week_of_month(d: Column | str) -> Column:
    """Days 1-7 are week 1, 8-14 week 2, ..., 29-31 week 5."""
    return (F.floor((F.dayofmonth(_c(d)) - 1) / 7) + 1).cast("int")


def day_of_week(d: Column | str) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(_c(d)) - 1


def quarter_label(d: Column | str) -> Column:
    """Quarter, 'T' and two-digit year, such as '1T24'."""
    c = _c(d)
    return F.concat(F.quarter(c).cast("string"), F.lit("T"), F.date_format(c, "yy"))


def month_label(d: Column | str) -> Column:
    """Month abbreviation, '-' and two-digit year, such as 'FEV-24'."""
    c = _c(d)
    return F.concat(_pick(MONTH_ABBREVIATIONS, F.month(c)), F.lit("-"), F.date_format(c, "yy"))


def month_name(d: Column | str) -> Column:
    return _pick(MONTH_NAMES, F.month(_c(d)))


def weekday_name(d: Column | str) -> Column:
    return _pick(WEEKDAY_NAMES, F.dayofweek(_c(d)))


def date_spine(bounds: DataFrame, start: str = "start_date", end: str = "end_date", name: str = "DATA") -> DataFrame:
    """One row per day between two date columns of ``bounds``, both inclusive.

    A reversed range or a NULL bound gives no rows (``sequence`` would count
    down, or return NULL).
    """
    lo, hi = F.col(start), F.col(end)
    return (
        bounds.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi))
        .select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias(name))
    )


def calendar_columns(d: Column | str = "DATA") -> list[Column]:
    """The 16 columns of the calendar dimension, in order, for a date column."""
    c = _c(d)
    return [
        c.alias("DATA"),
        F.trunc(c, "month").alias("PRIMEIRO_DIA_DO_MES"),
        F.last_day(c).alias("ULTIMO_DIA_DO_MES"),
        F.year(c).alias("ANO"),
        semester(c).alias("SEMESTRE"),
        F.quarter(c).alias("TRIMESTRE"),
        quarter_label(c).alias("TRIMESTRE_ANO"),
        F.month(c).alias("MES"),
        month_label(c).alias("MES_ANO"),
        month_name(c).alias("MES_DESCRICAO"),
        iso_week(c).alias("SEMANA"),
        week_of_month(c).alias("SEMANA_DO_MES"),
        F.dayofmonth(c).alias("DIA"),
        F.dayofyear(c).alias("DIA_DO_ANO"),
        day_of_week(c).alias("DIA_DA_SEMANA"),
        weekday_name(c).alias("DIA_DA_SEMANA_DESCRICAO"),
    ]
