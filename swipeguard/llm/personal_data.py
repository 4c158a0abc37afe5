"""Find personal data in texts: by patterns, and by a tagger for what has no fixed pattern.

Addresses of mail and machines, card numbers and international phone numbers follow strict
forms.  Names after a title, postal addresses, local phone numbers, spelled-out mail addresses and
numbers of identity papers do not: a conditional random field over word shapes finds these.  It is
trained from the labelled examples in ``personal_examples``, by the Spark driver in a few seconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from swipeguard.llm.arrow_map import TextWorker, add_text_columns
from swipeguard.llm.personal_examples import CUES, labelled_sentences
from swipeguard.llm.sequence_tagger import BatchTagger, Tagger, train

#: Kinds with a strict pattern, in the order that settles equal starts; learned kinds follow by name.
PATTERN_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits that no address follows is passed over whole, which keeps the search linear.
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"\S+")
#: Marks that don't belong to the data before and after them; a phone number may open with a bracket.
OPENING, CLOSING = "\"'[<", ".,;:!?\"')]>"

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Leftmost addresses: each ``@`` takes what may stand before it, back to the last address."""
    spans, at = [], 0
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, sign) if start < sign else None
        if domain:
            spans.append(("email", start, domain.end()))
        at = domain.end() if domain else sign + 1
    return spans


def pattern_spans(text: str) -> list[Span]:
    """Spans of the kinds with a strict pattern, in the order of ``PATTERN_KINDS``."""
    spans = _emails(text)
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text)
                  if m[1] and all(int(part) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = NOT_DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


def _tagged_spans(text: str, names: list[str], taken: list[Span]) -> list[Span]:
    """Words labelled as one piece of data, without marks at their edges or what overlaps ``taken``."""
    spans: list[Span] = []
    last = "O"
    for m, name in zip(WORD.finditer(text), names):
        kind = name.removeprefix("+")
        if name != kind and last == kind:
            spans[-1] = (kind, spans[-1][1], m.end())
        elif kind != "O":
            spans.append((kind, *m.span()))
        last = kind
    trimmed = []
    for name, start, end in spans:
        inner = text[start:end]
        start += len(inner) - len(inner.lstrip(OPENING))
        end -= len(inner) - len(inner.rstrip(CLOSING))
        if start < end and not any(a < end and start < b for _, a, b in taken):
            trimmed.append((name, start, end))
    return trimmed


def _worker(tagger: Tagger) -> TextWorker:
    batch_tagger = BatchTagger(tagger)

    def find(texts: list[str]) -> list[list]:
        found = []
        for text, labels in zip(texts, batch_tagger.tag([t.split() for t in texts])):
            spans = pattern_spans(text)
            if labels is not None:
                spans += _tagged_spans(text, [tagger.labels[n] for n in labels], spans)
            spans.sort(key=lambda s: (s[1], PATTERN_KINDS.index(s[0]) if s[0] in PATTERN_KINDS else 9, s[0]))
            found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
        return [found]

    return find


def find_personal_data(docs: DataFrame, text_col: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with ``personal``: the kind, start and end of all personal data, sorted by start.

    Places count code points, the end exclusive.  Spans of different patterns may overlap; what
    the tagger finds overlaps none of them.  Null and empty texts have no spans.  Each row is
    judged by itself, so repeated rows get equal results.  A column named ``personal`` is replaced.
    """
    tagger = tagger or train(labelled_sentences(), CUES)
    return add_text_columns(docs, text_col, "personal array<struct<kind: string, start: long, `end`: long>>",
                            lambda: _worker(tagger))


def pattern_only(spans: Column) -> Column:
    """The spans that a strict pattern found."""
    return F.filter(spans, lambda s: s.kind.isin(*PATTERN_KINDS))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s["end"])), ",")
