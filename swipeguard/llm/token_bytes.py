"""Token ids of whole texts as packed integers, with repeated pieces encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from itertools import chain, pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_PIECES = 1_000_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
#: Marks after a word, and perhaps a line break with the next line's first word.
_MARKS = ",.!*$%&#"
_WORD_AND_MARKS = re.compile(rf"( ?[^\W\d_]+)([{_MARKS}]+)(?:(\n)([^\W\d_]+))?")

#: Byte-level vocabularies write bytes that do not print as the characters from 256 on, in order.
BYTE_SYMBOLS = {byte: 256 + place for place, byte in enumerate(
    [*range(0x21), *range(0x7F, 0xA1), 0xAD])}
_SPACE_SYMBOL = chr(BYTE_SYMBOLS[0x20])


class PieceEncoder:
    """Encode texts exactly as the tokenizer does, as little-endian ids joined in one ``bytes``.

    A text is cut at places where no token can span the cut: at ASCII white space if the
    tokenizer drops white space, else before a space that follows a visible character.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = '"Removed"' in json.dumps(json.loads(tokenizer_json)["pre_tokenizer"])
        self.ignores_case = '"Lowercase"' in json.dumps(json.loads(tokenizer_json)["normalizer"])
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor share its cores
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}

    def _split(self, texts: list[str]) -> pa.ListArray:
        """The pieces between the cuts of each text, without the space that begins a later one."""
        if self.ignores_case:
            texts = [t.lower() if t.isascii() and "<" not in t else t for t in texts]
        if self.drops_space:
            texts = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ") for t in texts]
        return pc.split_pattern(pa.array(texts, pa.large_string()), " ")

    def _parts(self, piece: str) -> tuple[str, ...]:
        """A new piece as parts that are encoded alike and more likely known.

        The tokenizer always splits letters from the marks after them, and both from a single
        line break; case may not count.
        """
        if self.ignores_case and piece.isascii() and "<" not in piece:
            piece = piece.lower()
        found = _WORD_AND_MARKS.fullmatch(piece)
        if found and found[1].lstrip(" ").lower().isalpha():  # some capitals gain a mark in lower case
            return tuple(filter(None, found.groups()))
        if piece[-1:] in (",", ".") and piece[-2:-1].lower().isalpha():
            return piece[:-1], piece[-1]
        return (piece,)

    def _plain_word(self, word: str) -> str | None:
        """The symbols of a piece that is just one word of common letters; None for all others.

        Normalizing and splitting leave such a word whole, so its symbols can go straight to
        the tokenizer's merges, which halves the time for a new word.
        """
        letters = word[1:] if word[:1] == " " else word
        if not letters.isalpha():
            return None
        if letters.isascii():
            return (letters.lower() if self.ignores_case else word).translate(BYTE_SYMBOLS)
        if max(letters) >= "\u0530" or "Σ" in letters:
            return None
        if self.ignores_case:
            word = letters = letters.lower()
        if not letters.isalpha() or not is_normalized("NFC", letters):
            return None
        return word.encode().decode("latin-1").translate(BYTE_SYMBOLS)

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode the pieces not known yet; words of ASCII letters, with marks or without, go first."""
        known, merge, code, others = self.known, self.merge, self.code, []
        for piece in pieces:
            if piece in known:
                continue
            word = piece.rstrip(_MARKS)
            letters = word[1:] if word[:1] == " " else word
            if letters.isascii() and letters.isalpha():
                if (ids := known.get(word)) is None:
                    symbols = letters.lower() if self.ignores_case else letters
                    if letters is not word:
                        symbols = _SPACE_SYMBOL + symbols
                    ids = known[word] = array(code, [t.id for t in merge(symbols)]).tobytes()
                if len(word) == len(piece):
                    continue
                if (marks := known.get(piece[len(word):])) is not None:
                    known[piece] = ids + marks
                    continue
            others.append(piece)
        if others:
            self._learn_others(list(dict.fromkeys(others)))

    def _learn_others(self, new: list[str]) -> None:
        known = self.known
        parts = [self._parts(p) for p in new]
        mixed = []
        for word in dict.fromkeys(chain.from_iterable(parts)):
            if word not in known:
                if (plain := self._plain_word(word)) is None:
                    mixed.append(word)
                else:
                    known[word] = array(self.code, [t.id for t in self.merge(plain)]).tobytes()
        for word, found in zip(mixed, self.tokenizer.encode_batch_fast(
                mixed, add_special_tokens=False) if mixed else ()):
            known[word] = array(self.code, found.ids).tobytes()
        for piece, words in zip(new, parts):
            known[piece] = b"".join(map(known.__getitem__, words))

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        """Packed ids of texts that may be cut at every space.

        Each distinct piece of the batch is looked up once; its ids are then copied to all
        its places together.
        """
        cut = self._split(texts)
        ends = cut.offsets.to_numpy()
        coded = cut.values.dictionary_encode()
        places, pieces = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if not self.drops_space:  # the first piece of a text has no space before it
            first = [pieces[p] for p in places[ends[:-1]].tolist()]
            places[ends[:-1]] = np.arange(len(pieces), len(pieces) + len(first))
            pieces = [" " + p for p in pieces] + first
        self._learn(pieces)
        found = [self.known[p] for p in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        ids = np.frombuffer(b"".join(found), self.dtype)
        counts = sizes[places]
        until = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(sizes) - sizes)[places] - until[:-1]
        packed = ids[np.repeat(shift, counts) + np.arange(until[-1])].tobytes()
        bounds = (until[ends] * self.dtype.itemsize).tolist()
        return [packed[a:b] for a, b in pairwise(bounds)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, without special tokens added."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        if self.drops_space:
            return self._encode_cut(texts)
        spaced = {i: _CUT.split(t) for i, t in enumerate(texts) if _SPACE_AFTER_SPACE.search(t)}
        self._learn(chain.from_iterable(spaced.values()))
        rest = iter(self._encode_cut([t for i, t in enumerate(texts) if i not in spaced]))
        return [b"".join(map(self.known.__getitem__, spaced[i])) if i in spaced else next(rest)
                for i in range(len(texts))]
