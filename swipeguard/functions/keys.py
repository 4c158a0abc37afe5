"""Row keys for ledger rows.

* Stream messages get an id derived only from their log position, so
  processing a message again (a replayed micro-batch, a restart) gives the same
  id and an idempotent write.
* History rows get an id derived from the file they were read from and their
  position in the read, so repeated identical lines still get distinct ids.
  The prefixes keep the two families apart.
* The composite key (card and second) is offered for lookups by card and time;
  it is not unique, because a card can pay twice in one second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_rowid(kafka_partition: Column, kafka_offset: Column) -> Column:
    """32 lower-case hex digits that depend only on the message's log position."""
    return F.md5(F.concat_ws(":", F.lit("msg"), kafka_partition.cast("string"),
                             kafka_offset.cast("string")))


def history_rowid() -> Column:
    """32 hex digits, distinct per row of one history load.

    Built from the source file and the row's position in the read
    (``monotonically_increasing_id`` is stable for a given input split, so a
    retried task regenerates the same ids).
    """
    return F.md5(F.concat_ws(":", F.lit("hist"), F.input_file_name(),
                             F.monotonically_increasing_id().cast("string")))


def composite_key(card_id: Column, event_time: Column) -> Column:
    """``<card>_<yyyyMMddHHmmss>``, e.g. ``4000001234567890_20250312081500``."""
    return F.concat(card_id.cast("string"), F.lit("_"),
                    F.date_format(event_time, "yyyyMMddHHmmss"))
