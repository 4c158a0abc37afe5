"""Cutting repeated passages equals a plain-Python version on random texts, common passages included."""

import random

import pytest

from swipeguard.llm import repeated_lines


def plain_cut(docs: list[tuple[int, str]]) -> dict[int, str]:
    """One short sentence a line, so each three lines that an earlier text or place holds go."""
    first: dict[tuple, tuple[int, int]] = {}
    cut = {number: set() for number, _ in docs}
    for number, text in sorted(docs):
        lines = text.split("\n")
        filled = [at for at, line in enumerate(lines) if line.strip()]
        for run in zip(filled, filled[1:], filled[2:]):
            key = tuple(lines[at].strip() for at in run)
            seen = first.setdefault(key, (number, run[2]))
            if seen[0] != number or run[0] > seen[1]:
                cut[number].update(range(run[0], run[2] + 1))
    return {number: "\n".join(line for at, line in enumerate(text.split("\n")) if at not in cut[number])
            for number, text in docs}


@pytest.mark.parametrize("common_share", [1000, 20])
def test_equals_plain_version(spark, monkeypatch, common_share):
    monkeypatch.setattr(repeated_lines, "COMMON_SHARE", common_share)
    pick = random.Random(11)
    words = [f"line {number}" for number in range(12)] + ["", " "]
    docs = [(number, "\n".join(pick.choice(words) for _ in range(pick.randrange(25)))) for number in range(150)]
    docs += [(number, "license\nas is\nno warranty\n" + str(number)) for number in range(200, 300)]
    pick.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(frame).collect()}
    assert got == plain_cut(docs)
