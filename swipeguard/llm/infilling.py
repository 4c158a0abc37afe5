"""Rearrange texts for fill-in-the-middle training: the model sees both ends and writes the middle.

A text is a sequence of units, each a word with the white space before it.  It is cut before
two units drawn at random.  An indexable skip list finds where in the text these units start:
each link of a lane carries how many units and how many code points it passes, so descending
the lanes by accumulated widths reaches any unit in a few steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from swipeguard.llm.arrow_map import TextWorker, add_text_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
#: Links of one lane that a link of the next lane spans.
SPAN = 32
DRAW_DIGITS = 32


class UnitSkipList:
    """A text's units in order, found by rank.

    ``lanes`` go from the base to the sparsest express lane.  A base link passes one unit, a
    link of each next lane ``SPAN`` links of the one below (the last one what is left).
    """

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        blank = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
        # A unit ends where white space follows a word, and at the end of the text.
        ends = np.append(np.flatnonzero(~blank[:-1] & blank[1:]) + 1, len(points))[:len(points)]
        widths = np.diff(ends, prepend=0)
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > SPAN:
            units, chars = self.lanes[-1]
            heads = np.arange(0, len(units), SPAN)
            self.lanes.append((np.add.reduceat(units, heads), np.add.reduceat(chars, heads)))

    def __len__(self) -> int:
        return int(self.lanes[-1][0].sum())

    def start_of(self, rank: int) -> int:
        """Code points before unit ``rank``; before the end of the text if it has ``rank`` units."""
        link = passed = place = 0
        for units, chars in reversed(self.lanes):
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                place += int(chars[link])
                link += 1
            link *= SPAN
        return place


def rearrange(text: str, draw: str, fim_percent: int, suffix_first_percent: int) -> tuple:
    """Form, number of units, prefix and middle length, and the rearranged text, by 32 hex digits drawn."""
    units = UnitSkipList(text)
    size = len(units)
    first, second, use, order = (int(draw[at:at + 8], 16) for at in range(0, DRAW_DIGITS, 8))
    if not text or use % 100 >= fim_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", size, None, None, text
    low, high = sorted((first % (size + 1), second % (size + 1)))
    start, stop = units.start_of(low), units.start_of(high)
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < suffix_first_percent:
        return "spm", size, start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return "psm", size, start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def _worker(fim_percent: int, suffix_first_percent: int) -> TextWorker:
    return lambda drawn: list(zip(*(rearrange(
        t[DRAW_DIGITS:], t[:DRAW_DIGITS], fim_percent, suffix_first_percent) for t in drawn)))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   fim_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``docs`` with ``fim_text``, its ``fim_form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    Of the texts, ``fim_percent`` are rearranged: ``suffix_first_percent`` of these as ``spm``
    (suffix, prefix, middle), the others as ``psm``.  The rest stay ``plain``, as do empty and
    null texts and texts that hold a mark; their lengths are null.  Everything drawn depends on
    the seed and the id alone, so a repeated or retried row gets the same result; null ids draw
    as one.  Columns that already have these names are replaced.
    """
    draw = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))),
                              256), 1, DRAW_DIGITS)
    # The worker gets texts alone, so each travels behind the digits drawn for it.
    return add_text_columns(docs, F.concat(draw, F.coalesce(text_col, F.lit(""))),
                            "fim_form string, n_units long, prefix_chars long, middle_chars long, fim_text string",
                            lambda: _worker(fim_percent, suffix_first_percent))


def restored_text(fim_text: Column, fim_form: Column) -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(fim_text, ANY_MARK)
    return (F.when(fim_form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .when(fim_form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(fim_text))
