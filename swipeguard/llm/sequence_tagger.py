"""A linear-chain conditional random field over word shapes.

A word is known to the field only by its shape (``Smith,`` is ``Aa,``) and, if it is a cue
word such as ``street``, by itself.  Features are those of a word and its two neighbours, so the
score of a label is a sum of three table rows, and words unseen in training still have features.

The first word of a labelled stretch has the label ``x``, each further one ``+x``; all other
words have ``O``.
"""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

import numpy as np

OUTSIDE = "O"
#: Shapes remembered by a worker; there are few, but texts can hold any.
REMEMBERED_WORDS = 500_000
_RUNS = [(re.compile(r"[^\W\d_a-zà-öø-ÿ]+"), "A"), (re.compile(r"[^\W\d_A]+"), "a")]
_DIGITS = re.compile(r"\d")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Score of what can't be: a ``+x`` that follows neither ``x`` nor ``+x``.
NEVER = -1e3


def shape_of(word: str) -> str:
    """Letters in runs of ``A`` (capitals) and ``a``; each digit as ``0``, at most 24 characters."""
    word = word[:64]
    for run, mark in _RUNS:
        word = run.sub(mark, word)
    return _DIGITS.sub("0", word)[:24]


def features_of(word: str, cues: frozenset[str]) -> tuple[str, ...]:
    """The word's features, from fine to coarse."""
    shape = shape_of(word)
    digits = shape.count("0")
    found = [f"shape={shape}", f"core={shape.strip('.,;:!?()')}", f"first={shape[:1]}", f"last={shape[-1:]}",
             f"digits={digits if digits < 5 else '5-8' if digits < 9 else '9-11' if digits < 12 else '12+'}"]
    inner = _LETTERS.search(word[:64])
    if inner and inner[0].lower() in cues:
        found.append(f"cue={inner[0].lower()}")
    return tuple(found)


class Tagger(NamedTuple):
    """Trained weights: per feature and neighbour (before, own, after) one row of label scores."""

    labels: tuple[str, ...]
    cues: frozenset[str]
    features: dict[str, int]
    weights: np.ndarray  # (3, features + 1, labels); the last feature stands for unknown ones
    transitions: np.ndarray  # (labels, labels), from and to


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _expected(scores: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected counts of label pairs.

    ``scores`` is (places, sentences, labels); ``filled`` tells which places a sentence has.
    """
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for at in range(1, len(scores)):
        reached = _log_sum(ahead[at - 1][:, :, None] + moves, 1) + scores[at]
        ahead[at] = np.where(filled[at, :, None], reached, ahead[at - 1])
    for at in range(len(scores) - 2, -1, -1):
        left = _log_sum(moves + (scores[at + 1] + behind[at + 1])[:, None, :], 2)
        behind[at] = np.where(filled[at + 1, :, None], left, 0)
    total = _log_sum(ahead[-1], 1)[:, None]
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[..., None])
    return np.exp(ahead + behind - total), pairs[filled[1:]].sum(axis=0)


def train(sentences: list[list[tuple[str, str]]], cues: frozenset[str], rounds: int = 200,
          shrink: float = 0.003, rate: float = 0.4) -> Tagger:
    """Fit a tagger to ``(word, label)`` sentences by penalized likelihood; the result is deterministic."""
    labels = tuple(sorted({label for s in sentences for _, label in s} | {OUTSIDE}, key=lambda x: (x != OUTSIDE, x)))
    seen = [[features_of(word, cues) for word, _ in s] for s in sentences]
    features = {name: at for at, name in enumerate(dict.fromkeys(f for s in seen for word in s for f in word))}
    told = np.zeros((max(map(len, sentences)), len(sentences), len(labels)))
    active = np.zeros((*told.shape[:2], 3, len(features) + 1))  # which features each word has
    for number, sentence in enumerate(sentences):
        for place, (_, label) in enumerate(sentence):
            told[place, number, labels.index(label)] = 1
            for slot, near in enumerate((place - 1, place, place + 1)):
                if 0 <= near < len(sentence):
                    active[place, number, slot, [features[name] for name in seen[number][near]]] = 1
    active = active.reshape(told.shape[0] * told.shape[1], -1)
    filled = told.any(axis=2)
    told_moves = np.einsum("tna,tnb->ab", told[:-1], told[1:])
    weights = np.zeros((active.shape[1], len(labels)))
    allowed = np.array([[b[0] != "+" or a.removeprefix("+") == b[1:] for b in labels] for a in labels])
    moves = np.where(allowed, 0.0, NEVER)
    steep = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(rounds):
        scores = (active @ weights).reshape(told.shape)
        scores[0] += [NEVER * (label[0] == "+") for label in labels]
        guess, guess_moves = _expected(scores, filled, moves)
        slope = active.T @ np.where(filled[..., None], told - guess, 0).reshape(-1, len(labels))
        for value, gradient, past in ((weights, slope - shrink * weights, steep[0]),
                                      (moves, (told_moves - guess_moves - shrink * moves) * allowed, steep[1])):
            past += gradient ** 2
            value += rate * gradient / np.sqrt(past + 1e-8)
    return Tagger(labels, cues, features, weights.reshape(3, -1, len(labels)), moves)


class _Scores(dict):
    """Row number of each word's feature scores; words with equal features share a row.

    ``closes`` tells of each row whether its words end a sentence: they have over four
    characters and close with a full stop or the like, which leaves out ``Mr.`` and ``St.``
    """

    def __init__(self, tagger: Tagger):
        self.tagger = tagger
        self.rows: dict[tuple, int] = {}
        self.table: list[np.ndarray] = []
        self.closes: list[bool] = []

    def __missing__(self, word: str) -> int:
        key = features_of(word, self.tagger.cues), word[-1] in ".!?" and len(word) > 4
        row = self.rows.get(key)
        if row is None:
            row = self.rows[key] = len(self.table)
            known = [self.tagger.features.get(f, len(self.tagger.features)) for f in key[0]]
            self.table.append(self.tagger.weights[:, known].sum(axis=1))
            self.closes.append(key[1])
        self[word] = row
        return row


def best_labels(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label sequence of each sentence, all sentences moving on together.

    ``scores`` holds the words of all sentences in a row, ``sizes`` how many each has (at least one).
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    longest_first = sizes[order]
    best = scores[starts].copy()
    came_from = np.zeros(scores.shape, np.int16)
    for step in range(1, int(longest_first[0]) if len(order) else 0):
        live = int(np.searchsorted(-longest_first, -step, side="left"))  # sentences longer than ``step``
        ways = best[:live, :, None] + moves
        origin = ways.argmax(axis=1)
        came_from[starts[:live] + step] = origin
        best[:live] = np.take_along_axis(ways, origin[:, None, :], 1)[:, 0] + scores[starts[:live] + step]
    labels = np.zeros(len(scores), np.int16)
    labels[starts + longest_first - 1] = best.argmax(axis=1)
    for step in range(int(longest_first[0]) - 1 if len(order) else 0, 0, -1):
        live = int(np.searchsorted(-longest_first, -step, side="left"))
        at = starts[:live] + step
        labels[at - 1] = came_from[at, labels[at]]
    return labels


class BatchTagger:
    """Tags many texts at once; keeps the features of words it has seen."""

    def __init__(self, tagger: Tagger, caution: float = 0.5):
        """``caution`` is taken off each label's score, so that only clear cases are labelled."""
        self.tagger = tagger._replace(transitions=tagger.transitions.astype(np.float32))
        self.caution = caution
        self.known = _Scores(tagger)
        moves = tagger.transitions - tagger.transitions[0, 0]
        self.further = np.array([label[0] == "+" for label in tagger.labels])
        self.first = ~self.further & (np.arange(len(self.further)) > 0)
        #: The most that the move to a label, and the one back outside, can add to a stretch.
        self.enter = np.maximum(moves.max(axis=0), np.where(self.further, NEVER, 0)).astype(np.float32)
        self.leave = max(0.0, float(moves[1:, 0].max()))

    def _may_have_labels(self, scores: np.ndarray, sentence: np.ndarray) -> np.ndarray:
        """Of each sentence, whether a labelled stretch could beat leaving all words outside.

        A stretch has one first word, and gains at most what all further words could add.
        """
        gains = scores - scores[:, :1] + self.enter
        starts = np.flatnonzero(np.diff(sentence, prepend=-1))
        begin = np.maximum.reduceat(gains[:, self.first].max(axis=1), starts)
        more = np.add.reduceat(np.maximum(gains[:, self.further].max(axis=1), 0), starts)
        return begin + more + self.leave >= 0

    def tag(self, texts: list[list[str]]) -> list[np.ndarray | None]:
        """Label numbers of each text's words, or None where all lie outside.

        Sentences in which no label can win are told beforehand; only the others are decoded.
        """
        if len(self.known) > REMEMBERED_WORDS:
            self.known = _Scores(self.tagger)
        counts = np.array([len(words) for words in texts])
        total = int(counts.sum())
        if not total:
            return [None] * len(texts)
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, total)
        closes = np.array(self.known.closes)[rows]
        text_ends = np.cumsum(counts)[counts > 0]
        closes[text_ends - 1] = True
        table = np.array(self.known.table, np.float32)
        scores = table[rows, 1]
        inner = ~closes[:-1]
        scores[1:][inner] += table[rows[:-1][inner], 0]
        scores[:-1][inner] += table[rows[1:][inner], 2]
        sentence = np.cumsum(closes) - closes
        scores[:, 0] += self.caution
        starts = np.append(True, closes[:-1])
        scores[np.ix_(starts, self.further)] += NEVER
        wanted = self._may_have_labels(scores, sentence)
        chosen = wanted[sentence]
        labels = np.zeros(total, np.int16)
        if chosen.any():
            sizes = np.bincount(sentence[chosen])
            labels[chosen] = best_labels(scores[chosen], sizes[sizes > 0], self.tagger.transitions)
        ends = np.cumsum(counts)
        return [part if part.any() else None for part in (labels[e - n:e] for e, n in zip(ends, counts))]
