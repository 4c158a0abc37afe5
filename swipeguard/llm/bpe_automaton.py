"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair merging produces.
It starts as one state in which every base symbol may follow.  Each merge
``a b -> ab``, in order, then adds one gadget:

* after ``a``, ``b`` may no longer follow: the token ``a`` leads to a new state that
  differs from its old one only in the missing arc ``b``;
* ``ab`` may follow wherever ``a`` may, and leads to the state ``b`` led to.

States are stored as such differences, so the automaton is as large as the merge list.
Arcs are worked out when first taken and then read from a table.  Each word has exactly
one path, which encoding finds by table lookups.
"""

from __future__ import annotations

import json
from hashlib import sha256

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from swipeguard.llm.arrow_map import TextWorker, add_text_columns, built_once, share_file

#: Different space-separated pieces of text remembered per task.
REMEMBERED_PIECES = 400_000


class MergeAutomaton:
    """The token automaton of a merge list; symbols are strings."""

    def __init__(self, merges: list[tuple[str, str]], base: set[str]):
        self.born = dict.fromkeys(base, 0)
        self.halves: dict[str, tuple[str, str]] = {}
        self.cut: dict[tuple[str, str], int] = {}
        self.table: dict[tuple[str, str], bool] = {}
        self.longest = 1
        for turn, (a, b) in enumerate(merges, start=1):
            self._add_gadget(turn, a, b)

    def _add_gadget(self, turn: int, a: str, b: str) -> None:
        if a not in self.born or b not in self.born or not self._open(a, b, turn):
            return  # no token sequence has this pair, so the merge never applies
        self.cut[a, b] = turn
        if a + b in self.born:
            raise ValueError(f"two merges make {a + b!r}")
        self.born[a + b] = turn
        self.halves[a + b] = (a, b)
        self.longest = max(self.longest, len(a + b))

    def _open(self, last: str, token: str, turn: int) -> bool:
        """Whether ``token`` has an arc from the state after ``last``, before gadget ``turn``.

        The state after a merged token is the one its second half had just before the
        merge, and an arc for a merged token stands where its first half had one; so the
        arc is open unless a cut lies on the way down both.
        """
        state, before = last, turn
        while True:
            arc, until = token, before
            while True:
                if self.cut.get((state, arc), before) < min(before, until):
                    return False
                if arc not in self.halves:
                    break
                until = min(until, self.born[arc] + 1)
                arc = self.halves[arc][0]
            if state not in self.halves:
                return True
            before = self.born[state]
            state = self.halves[state][1]

    def follows(self, last: str, token: str) -> bool:
        """Table lookup of the arc for ``token`` from the state after ``last``."""
        key = (last, token)
        known = self.table.get(key)
        if known is None:
            known = self.table[key] = self._open(last, token, len(self.cut) + len(self.born))
        return known

    def encode(self, symbols: str, end: str = "") -> list[str]:
        """The tokens of one pre-split word; ``end`` marks its last symbol.

        Takes the longest token with an arc and backs up from dead ends.  No place in the
        word is reached twice, as each prefix has one token path.
        """
        size, born, table = len(symbols), self.born, self.table
        path: list[str] = []
        starts: list[int] = []
        at, stop = 0, min(size, self.longest)
        while at < size:
            while stop > at:
                token = symbols[at:stop] if stop < size else symbols[at:] + end
                if token in born and (not path or table.get((path[-1], token))
                                      or self.follows(path[-1], token)):
                    path.append(token)
                    starts.append(at)
                    at, stop = stop, min(size, stop + self.longest)
                    break
                stop -= 1
            else:
                if not path:
                    raise ValueError(f"{symbols!r} has a symbol outside the vocabulary")
                path.pop()
                at, stop = starts.pop(), at - 1
        return path


class AutomatonTokenizer:
    """Encode and decode with the automaton built from a tokenizer file's merge list.

    The file's own normalizer and word splitter prepare the text.  Special tokens in a
    text are kept whole, as the file declares them.  Pieces of text between ASCII white
    space are encoded once and remembered; tokens never span white space.
    """

    def __init__(self, tokenizer_json: str | bytes):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in [*self.ids.items(), *special.items()]}
        self.special = special
        self.split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")"
            if special else "(?!)()")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = {a + b for a, b in merges}
        self.automaton = MergeAutomaton(merges, {t for t in self.ids if t not in made})
        library = Tokenizer.from_buffer(tokenizer_json) if isinstance(tokenizer_json, bytes) else (
            Tokenizer.from_str(tokenizer_json))
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.words: dict[str, tuple[int, ...]] = {}
        self.pieces: dict[bytes, tuple[int, str, str]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED_PIECES:
                self.words.clear()
            found = self.words[word] = tuple(
                self.ids[t] for t in self.automaton.encode(word, self.end))
        return found

    def _piece(self, piece: str) -> list[int]:
        """The ids of a piece without ASCII white space."""
        ids: list[int] = []
        for part in self.split.split(piece):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                clean = self.normalizer.normalize_str(part) if self.normalizer else part
                for word, _ in self.splitter.pre_tokenize_str(clean):
                    ids.extend(self._word(word))
        return ids

    def _remember(self, piece: bytes, ids: list[int]) -> None:
        """Of a piece: token count, and its ids and labels, each joined by spaces."""
        labels = self.labels
        self.pieces[piece] = (len(ids), " ".join(map(str, ids)), " ".join([labels[i] for i in ids]))

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces, normalized and split in one call where they stay apart."""
        if not pieces:
            return
        texts = [p.decode("utf-8", "replace") for p in pieces]
        joined = " ".join(texts)
        if joined.split() != texts:  # other white space than ASCII's would vanish or part a piece among the others
            spaced = {at for at, text in enumerate(texts) if text.split() != [text]}
            for at in spaced:
                self._remember(pieces[at], self._piece(texts[at]))
            self._learn([piece for at, piece in enumerate(pieces) if at not in spaced])
            return
        clean = self.normalizer.normalize_str(joined) if self.normalizer else joined
        apart = clean.split(" ")
        if len(apart) != len(pieces) or any(t in joined for t in self.special):
            for piece, text in zip(pieces, texts):
                self._remember(piece, self._piece(text))
            return
        words = iter([*self.splitter.pre_tokenize_str(clean), ("", (len(clean) + 1, 0))])
        (word, (start, _)), stop = next(words), -1
        for piece, text in zip(pieces, apart):
            stop += len(text) + 1
            ids: list[int] = []
            while start < stop:
                ids.extend(self._word(word))
                word, (start, _) = next(words)
            self._remember(piece, ids)

    def _pieces(self, text: str) -> list[tuple[int, str, str]]:
        pieces = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
        known = self.pieces
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        if new := [p for p in dict.fromkeys(pieces) if p not in known]:
            self._learn(new)
        return [found for found in map(known.__getitem__, pieces) if found[0]]

    def encode(self, text: str) -> list[int]:
        return [int(i) for p in self._pieces(text) for i in p[1].split(" ")]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs taken, joined by spaces."""
        return " ".join(self.labels[i] for i in ids)

    def digest(self, text: str) -> tuple[int, str, str]:
        """Token count, SHA-256 of the decimal ids, SHA-256 of the decoded text."""
        pieces = self._pieces(text)
        return (sum(p[0] for p in pieces),
                sha256(" ".join(p[1] for p in pieces).encode()).hexdigest(),
                sha256(" ".join(p[2] for p in pieces).encode()).hexdigest())


def _encode_worker(spec, digests: bool) -> TextWorker:
    tokenizer = built_once(spec, AutomatonTokenizer)
    if digests:
        return lambda texts: list(zip(*map(tokenizer.digest, texts)))

    def both(texts: list[str]) -> list[list]:
        ids = [tokenizer.encode(t) for t in texts]
        return [ids, [tokenizer.decode(i) for i in ids]]

    return both


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``; null texts have no tokens.

    The tokenizer file is read by the driver and broadcast; its size does not depend on
    the data.  Columns that already have these names are replaced.
    """
    spec = share_file(docs.sparkSession, tokenizer_file)
    return add_text_columns(docs, text_col, "token_ids array<int>, decoded_text string",
                            lambda: _encode_worker(spec, digests=False))


def encoding_digests(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 of its ids and of its decoded text.

    For comparing two encodings of a corpus without moving the tokens.
    """
    spec = share_file(docs.sparkSession, tokenizer_file)
    return add_text_columns(docs, text_col,
                            "n_tokens long, ids_sha256 string, decoded_sha256 string",
                            lambda: _encode_worker(spec, digests=True))
