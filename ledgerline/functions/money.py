"""Exact decimal money arithmetic.

Amounts stay ``decimal(13,2)``; products are computed exactly at a wider scale
and rounded once, half away from zero, back to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import MONEY


def to_money(c: Column) -> Column:
    """Round half away from zero to cents and cast to ``decimal(13,2)``."""
    return F.round(c, 2).cast(MONEY)


def grow_by_rate(amount: Column, rate: Column) -> Column:
    """``amount x (1 + rate / 100)``, computed exactly and rounded once to cents."""
    return to_money(amount * (F.lit(100).cast("decimal(3,0)") + rate) / F.lit(100).cast("decimal(3,0)"))


def interest_on(amount: Column, rate: Column) -> Column:
    """``amount x rate / 100`` rounded to cents: one period's interest."""
    return to_money(amount * rate / F.lit(100).cast("decimal(3,0)"))


def priced_principal(principal: Column, rate: Column) -> Column:
    """A loan principal with its flat interest added: ``principal x (100 + rate) / 100``."""
    return grow_by_rate(principal, rate)


def split_evenly(amount: Column, parts: Column) -> Column:
    """``amount / parts`` rounded to cents; null unless ``parts`` is at least one."""
    return F.when(parts >= 1, to_money(amount / parts.cast("decimal(10,0)")))
