"""Find and shorten stretches of texts that repeat themselves at once, such as looping output.

A run is a stretch of words with a smallest period that no neighbouring word extends.  Every
run holds a Lyndon word of its period's length (one smaller than all its own endings) that is
the longest such word at its place, under some order of the words or under the reverse order.
So the work has three steps:

* suffixes are grouped by their longest Lyndon word, which is the first phase of a linear
  suffix sorter, once under each order;
* each of these words is a root: it is extended to both sides as far as words one period
  apart agree, by comparing numbered blocks of 1, 2, 4, ... words;
* equal results are merged, and short runs dropped.

Words too rare to lie in a run are left out beforehand, so ordinary prose costs little.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from swipeguard.llm.arrow_map import TextWorker, add_text_columns

#: Words searched together; a longer repetitive stretch is searched alone.
BLOCK_WORDS = 200_000


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of ``codes``.

    Places start in groups by their code and the groups are taken from the highest down.  All
    places in a group begin with the same word.  The nearest place to the left that is not yet
    taken is followed by one or more copies of that word, so its own word grows by them: it
    moves to a new group just above its old one.
    """
    size = len(codes)
    members: list[list[int]] = [[] for _ in range(max(codes, default=-1) + 1)]
    for at, code in enumerate(codes):
        members[code].append(at)
    group = list(codes)
    length = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    left = list(range(-1, size - 1))
    taken = bytearray(size)
    result = [0] * size
    current = len(members) - 1
    while current >= 0:
        here = [at for at in members[current] if group[at] == current]
        width = length[current]
        for at in here:
            taken[at] = 1
            result[at] = width
        followed: dict[int, int] = {}
        for at in here:
            open_at = left[at]
            if open_at >= 0 and taken[open_at]:
                path = [at]
                while open_at >= 0 and taken[open_at]:
                    path.append(open_at)
                    open_at = left[open_at]
                for passed in path:
                    left[passed] = open_at
            if open_at >= 0:
                followed[open_at] = followed.get(open_at, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for at, times in followed.items():
            moves.setdefault((times, group[at]), []).append(at)
        # Of one old group, places followed by more copies end up above those with fewer.
        for times, old in sorted(moves, reverse=True):
            new, upper = len(members), above[old]
            members.append(moves[times, old])
            length.append(length[old] + times * width)
            below.append(old)
            above.append(upper)
            below[upper] = above[old] = new
            for at in members[new]:
                group[at] = new
        current = below[current]
    return result


def _block_names(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For widths 1, 2, 4, ... up to ``longest``, a number for the block at each place; equal blocks share it."""
    names = [codes]
    while (width := 1 << len(names)) <= min(longest, len(codes)):
        half, last = width // 2, names[-1]
        pairs = last[:len(codes) - width + 1] * (int(last.max()) + 1) + last[half:half + len(codes) - width + 1]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
    return names


def _agreeing(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on (step 1), or right before them (step -1)."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        width, name = 1 << level, names[level]
        x, y = (a + total, b + total) if step > 0 else (a - total - width, b - total - width)
        inside = np.flatnonzero((x >= 0) & (y < len(name)))
        equal = inside[name[x[inside]] == name[y[inside]]]
        total[equal] += width
    return total


def _block_runs(codes: np.ndarray, longest: int, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows of start, length and period of the runs in ``codes``, whose stretches have at most ``longest`` words."""
    top = int(codes.max())
    places = np.arange(len(codes))
    periods = np.concatenate([lyndon_lengths(codes.tolist()), lyndon_lengths((top - codes).tolist())])
    roots = np.column_stack([np.tile(places, 2), periods])
    roots = roots[(periods * min_repeats <= longest) & (roots.sum(axis=1) < len(codes))]
    start, period = roots[codes[roots[:, 0]] == codes[roots.sum(axis=1)]].T
    names = _block_names(codes, longest)
    after = _agreeing(names, start, start + period, 1)
    before = _agreeing(names, start, start + period, -1)
    found = np.column_stack([start - before, before + period + after, period])
    return np.unique(found[found[:, 1] >= np.maximum(min_length, min_repeats * period)], axis=0)


def _repetitive(codes: np.ndarray, places: np.ndarray, min_length: int,
                min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Blocks of whole stretches in which runs are possible: codes, places, longest stretch.

    Each word of a run occurs in it ``min_repeats`` times, less a part of the last repeat: so
    a word that is rarer within its stretch parts it.  Codes are made to differ between stretches.
    """
    while len(places):
        stretch = np.cumsum(np.diff(places, prepend=places[0]) > 1)
        _, codes, counts = np.unique(stretch * (int(codes.max()) + 1) + codes, return_inverse=True, return_counts=True)
        fits = (counts[codes] >= min_repeats) & (np.bincount(stretch)[stretch] >= min_length)
        if np.count_nonzero(fits) > 0.9 * len(fits):  # the rest is left to the search
            break
        codes, places = codes[fits], places[fits]
    if not len(places):
        return
    starts = np.flatnonzero(np.diff(places, prepend=places[0] - 2) > 1)
    ends = np.append(starts[1:], len(places))
    first = 0
    for at in range(len(starts)):
        if at + 1 == len(starts) or ends[at + 1] - starts[first] > BLOCK_WORDS:
            part = slice(starts[first], ends[at])
            yield (np.unique(codes[part], return_inverse=True)[1], places[part],
                   int((ends[first:at + 1] - starts[first:at + 1]).max()))
            first = at + 1


def find_runs(texts: list[list[bytes]], min_length: int = 6, min_repeats: int = 4) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each text, a list of words, in this order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers, begins, seen, at = [], [], 0, 0
    for words in texts:
        known = defaultdict(count(seen).__next__)
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        begins.append(at)
        seen, at = seen + len(known), at + len(words) + 1  # the gap keeps texts apart
    if not seen:
        return found
    codes = np.concatenate(numbers)
    places = np.concatenate([np.arange(len(n)) + b for n, b in zip(numbers, begins)])
    often = np.bincount(codes)[codes] >= min_repeats
    for block, where, longest in _repetitive(codes[often], places[often], min_length, min_repeats):
        for start, length, period in _block_runs(block, longest, min_length, min_repeats).tolist():
            place = int(where[start])
            text = int(np.searchsorted(begins, place, side="right")) - 1
            found[text].append((place - begins[text], length, period))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` less what any run repeats after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[at] for at in np.flatnonzero(keep)]


def _worker(min_length: int, min_repeats: int) -> TextWorker:
    def search(texts: list[str]) -> list[list]:
        split = [t.encode("utf-8", "surrogatepass").split() for t in texts]  # bytes split at ASCII white space only
        runs = find_runs(split, min_length, min_repeats)
        kept = [b" ".join(without_repeats(w, r)).decode("utf-8", "surrogatepass") for w, r in zip(split, runs)]
        return [[[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs], kept]

    return search


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """``docs`` with the ``runs`` of each text and ``collapsed_text``, its words without their repeats.

    Words are what ASCII white space separates, numbered from 0.  A run has at least
    ``min_length`` words and ``min_repeats`` times its period (at least 2); runs are sorted by
    start.  The first period of a run stays, unless another run repeats it.  Null and empty
    texts have no runs and an empty collapsed text.  Each row is judged by itself, so repeated
    rows get equal results.  Columns that already have these names are replaced.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    return add_text_columns(docs, text_col,
                            "runs array<struct<start: long, length: long, period: long>>, collapsed_text string",
                            lambda: _worker(min_length, min_repeats))
