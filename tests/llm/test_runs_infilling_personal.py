"""Periodic runs, infilling and personal data against brute-force versions, round trips and held-out sentences."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from swipeguard.llm import infilling, periodic_runs, personal_data, sequence_tagger
from swipeguard.llm.personal_examples import CUES, labelled_sentences

SCHEMA = "doc_id long, text string, runs string, fim_text int, personal double"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, blank and long texts, ties, repeated rows, and extra columns named like results."""
    loop = "go on " * 20_000
    texts = [None, "", " \n\t", "one", "a b a b a b a b c", "a b a b a b a b c", loop, "x" * 200_000, "a <S> b"]
    rows = [(i, t, "r", 1, 2.0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", "r", 1, 2.0)], SCHEMA)


def plain_runs(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, unless a shorter period explains it."""
    found = []
    for period in range(1, len(words)):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - at + period
            stretch = words[at:at + length]
            if length >= max(min_length, min_repeats * period) and not any(
                    stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((at, length, period))
            at = stop + 1
    return sorted(found)


@pytest.mark.parametrize("min_length,min_repeats", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_brute_force(min_length, min_repeats):
    pick = random.Random(min_repeats)
    for _ in range(300):
        texts = []
        for _ in range(3):
            words: list[bytes] = []
            for _ in range(pick.randrange(8)):
                words += [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(1, 5))] * pick.randint(1, 7)
            texts.append(words)
        assert periodic_runs.find_runs(texts, min_length, min_repeats) == [
            plain_runs(words, min_length, min_repeats) for words in texts]


def test_lyndon_lengths():
    pick = random.Random(5)
    for _ in range(500):
        codes = [pick.randrange(4) for _ in range(pick.randint(1, 30))]
        longest = [next((stop for stop in range(at + 1, len(codes)) if codes[stop:] < codes[at:]), len(codes)) - at
                   for at in range(len(codes))]
        assert periodic_runs.lyndon_lengths(codes) == longest


def test_collapse_odd_rows(docs):
    got = periodic_runs.collapse_runs(docs).select("doc_id", "runs", "collapsed_text").collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == docs.count() and sum(r.doc_id == 4 for r in got) == 2
    assert all(by_id[i].runs == [] for i in (0, 1, 2, 3, 7, None))
    assert [by_id[i].collapsed_text for i in (0, 1, 2, 3, 4)] == ["", "", "", "one", "a b c"]
    assert [tuple(r) for r in by_id[4].runs] == [(0, 8, 2)]
    assert [tuple(r) for r in by_id[6].runs] == [(0, 40_000, 2)] and by_id[6].collapsed_text == "go on"
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_skip_list_finds_every_unit():
    pick = random.Random(3)
    for size in [*range(40), 5000]:
        text = "".join(pick.choice("ab \n\t\u00e9\U0001f600") for _ in range(size))
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        found = infilling.UnitSkipList(text)
        assert len(found) == len(units)
        for rank in range(0, len(units) + 1, 1 + size // 50):
            assert found.start_of(rank) == len("".join(units[:rank]))


def test_infilling_round_trip(spark, docs):
    many = docs.select("doc_id", "text").unionByName(
        spark.range(1000, 1400).selectExpr("id doc_id", "concat(' word', id, '  of <many\n', id % 7, ' ') text"))
    made = infilling.fill_in_middle(many).withColumn(
        "restored", infilling.restored_text(F.col("fim_text"), F.col("fim_form"))).collect()
    assert all(r.restored == (r.text or "") for r in made)
    forms = {form: [r for r in made if r.fim_form == form] for form in ("plain", "spm", "psm")}
    assert 150 < len(forms["plain"]) < 260 and len(forms["spm"]) > 2 * len(forms["psm"]) > 0
    assert all(r.fim_form == "plain" and r.prefix_chars is None for r in made if not r.text or "<S>" in r.text)
    for r in forms["spm"]:
        assert r.fim_text.endswith("<M>" + r.text[r.prefix_chars:r.prefix_chars + r.middle_chars])
    again = infilling.fill_in_middle(many.repartition(3)).select("doc_id", "fim_text").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.fim_text) for r in made}


def plain_patterns(text: str) -> list[tuple[str, int, int]]:
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    def luhn(number: str) -> bool:
        twice = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, fits) in rules.items()
            for m in re.finditer(pattern, text) if fits(m[0])]


def test_patterns_equal_plain_search():
    pick = random.Random(7)
    # Made-up pieces that join to valid, broken and overlapping addresses and numbers.
    pieces = ["a", "b.c", "@", "@d.e", ".", "-", " ", "+1", "12", "300", "4", "1.2.3.4", "(555)", "4111 1111 1111 1111", "_x"]
    for _ in range(5000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(14)))
        assert personal_data.pattern_spans(text) == plain_patterns(text), text


def test_tagger_on_unseen_sentences():
    """Made-up sentences: a clear majority is found, and none of the harmless ones is marked."""
    tagger = sequence_tagger.BatchTagger(sequence_tagger.train(labelled_sentences(), CUES))
    personal = ["Ask Dr. Maria Quist about it.", "Contact Mr. Ian Wu for keys.", "Tell Mrs. Joan Price that we came.",
                "It is at 4410 West Park Avenue in town.", "You can phone 555-0188 tonight.", "his phone is 555-0133.",
                "SSN 123-45-6789 is hers", "Passport number B7654321 is lost", "write to anna at example dot com soon"]
    harmless = ["The Road to 12 Hills", "In 2012 the price was 4551.", "She sold 40 maps and 3 books.",
                "Look at the old mill on the hill.", "And The Best Of All Was Here", "", "12 34 56"]
    found = [labels is not None for labels in tagger.tag([s.split() for s in personal])]
    assert sum(found) >= 7
    assert not any(labels is not None for labels in tagger.tag([s.split() for s in harmless]))


def test_best_labels_equal_search():
    import itertools

    import numpy as np
    pick = np.random.default_rng(2)
    sizes = np.array([3, 1, 5, 4, 5])
    scores, moves = pick.normal(size=(int(sizes.sum()), 3)), pick.normal(size=(3, 3))
    got, at = sequence_tagger.best_labels(scores, sizes, moves), 0
    for size in sizes:
        def total(labels, at=at):
            return (sum(scores[at + i, y] for i, y in enumerate(labels))
                    + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        assert tuple(got[at:at + size]) == max(itertools.product(range(3), repeat=int(size)), key=total)
        at += size


def test_personal_data_odd_rows(docs):
    got = personal_data.find_personal_data(docs).select("doc_id", "personal").collect()
    assert len(got) == docs.count() and all(r.personal == [] for r in got)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
