"""Render transactions and profiles as comma-separated text lines.

The line formats are fixed: a transaction is
``card,amount,member,pos,postcode,time`` and a profile is
``card,ucl,postcode,score,time``.  Doubles print in their shortest exact form
with at least one decimal, in scientific notation from 10^7 up or below 10^-3
(Spark's cast to string): ``120.0``, ``11.4``, ``1.0E7``.  A null field prints
as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_null(value: Column) -> Column:
    """Text of a value, or the word null; ``concat_ws`` alone would skip nulls."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def transaction_line(card_id: Column, amount: Column, member_id: Column, pos_id: Column,
                     postcode: Column, transaction_dt: Column) -> Column:
    return F.concat_ws(",", *[text_or_null(c) for c in
                              (card_id, amount, member_id, pos_id, postcode, transaction_dt)])


def profile_line(card_id: Column, ucl: Column, postcode: Column, score: Column,
                 transaction_time: Column) -> Column:
    time_text = F.date_format(transaction_time, "yyyy-MM-dd HH:mm:ss")
    return F.concat_ws(",", *[text_or_null(c) for c in (card_id, ucl, postcode, score, time_text)])


def verdict_line(transaction: Column, status: Column) -> Column:
    """``<transaction line> --> <status>``, the human-readable verdict feed."""
    return F.concat(transaction, F.lit(" --> "), status)
