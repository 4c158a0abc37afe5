"""Quality rules from how a public tokenizer sees a text.

Well-formed prose in a language splits into tokens at a steady rate.  Three measures of a
whole text are held against bands for its language, or its script if the language is unknown:

* characters per token over its words;
* the share of tokens that are single bytes, which the vocabulary falls back to for
  characters that it lacks;
* the entropy of the token distribution in bits, relative to the most that the text's
  number of tokens allows.

Two plain rules come first: a text needs some words, and must not repeat itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from swipeguard.llm.arrow_map import TextWorker, add_text_columns, built_once, share_file

REMEMBERED_WORDS = 400_000
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: Share of single bytes that any text may have beyond its band, as a name or sign can bring a few.
BYTE_SLACK = 0.02
#: Decimals of the values that limits are taken from.
MEASURE_DECIMALS, STRAY_DECIMALS = 5, 3

#: Letters of the scripts told apart, as ranges of code points.
SCRIPTS = {
    "latin": [(0x41, 0x5B), (0x61, 0x7B), (0xC0, 0x250)],
    "greek": [(0x370, 0x400)],
    "cyrillic": [(0x400, 0x530)],
    "arabic": [(0x600, 0x700)],
    "cjk": [(0x3040, 0x3100), (0x3400, 0xA000), (0xAC00, 0xD7B0)],
}
_EDGES = np.array(sorted(edge for spans in SCRIPTS.values() for span in spans for edge in span))
_OWNERS = [next((name for name, spans in SCRIPTS.items() if any(a <= edge < b for a, b in spans)), None)
           for edge in [0, *_EDGES.tolist()]]


@dataclass(frozen=True)
class Band:
    """Accepted values of one language or script.

    Characters per token may leave ``usual`` by ``spread`` over the root of the token count,
    as the mean of a short text strays further, but always by ``leeway``.  Below ``usual``,
    ``spread_below`` takes the place of ``spread`` if it is given.
    """
    usual: float
    spread: float
    leeway: float
    max_byte_share: float
    min_relative_entropy: float
    spread_below: float | None = None


#: For scripts without labelled texts: wide enough for any prose in the script.
SCRIPT_BANDS = {
    "latin": Band(4.0, 8.0, 2.8, 0.05, 0.4),
    "greek": Band(2.0, 8.0, 1.5, 0.3, 0.4),
    "cyrillic": Band(3.0, 8.0, 2.0, 0.05, 0.4),
    "arabic": Band(2.0, 8.0, 1.5, 0.4, 0.4),
    "cjk": Band(1.2, 8.0, 1.0, 0.8, 0.4),
    "other": Band(3.0, 10.0, 2.8, 0.95, 0.3),
}


def repeated_words(words: list, window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the list."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys, factor = np.zeros(count, np.uint64), 1
    for step in range(window):
        keys += hashes[step:step + count] * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
    _, place, often = np.unique(keys, return_inverse=True, return_counts=True)
    if len(often) == count:
        return 0
    again = (often > 1)[place]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += again
    edges[window:window + count] -= again
    return int((np.cumsum(edges[:-1]) > 0).sum())


def main_script(text: str) -> str:
    """The script with most letters in the text, or ``other`` if it has none of the known ones."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    totals = dict.fromkeys(SCRIPTS, 0)
    for owner, count in zip(_OWNERS, np.bincount(np.searchsorted(_EDGES, points, "right")).tolist()):
        if owner:
            totals[owner] += count
    best = max(totals, key=totals.get)
    return best if totals[best] else "other"


def _measure_worker(model: bytes) -> TextWorker:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = tokenizer.vocab_size()
    kind = np.uint16 if size <= 1 << 16 else np.uint32
    is_byte = np.array([tokenizer.is_byte(i) for i in range(size)])
    known: dict[bytes, bytes] = {}

    def measure(text: str) -> tuple:
        words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
        chars = len(text) - sum(map(text.count, SPACE))
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        counts = (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                  repeated_words(words), main_script(text))
        if not words:
            return (*counts, 0, None, None, None)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if new := [w for w in dict.fromkeys(words) if w not in known]:
            for word, ids in zip(new, tokenizer.encode([w.decode() for w in new], num_threads=1)):
                known[word] = np.array(ids, kind).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), kind)
        often = np.bincount(ids, minlength=size)
        in_bytes, often = int(often[is_byte].sum()), often[often > 0]
        entropy = np.log2(len(ids)) - float((often * np.log2(often)).sum()) / len(ids)
        return (*counts, len(ids), chars / len(ids), in_bytes / len(ids),
                float(entropy / np.log2(len(ids))) if len(ids) > 1 else 1.0)

    return lambda texts: list(zip(*map(measure, texts)))


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "script string, n_tokens long, chars_per_token double, byte_share double, "
            "relative_entropy double")


def measure_texts(docs: DataFrame, tokenizer_model: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures; the ratios are null for a text without words.

    Null texts count as empty.  Columns that already have the names of measures are replaced.
    """
    model = share_file(docs.sparkSession, tokenizer_model)
    return add_text_columns(docs, text_col, MEASURES, lambda: built_once(model, _measure_worker))


def _base_failed(min_words: int, max_repeat_percent: int) -> Column:
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def fit_bands(good_docs: DataFrame, tokenizer_model: str, text_col: str = "text",
              lang_col: str = "lang", min_docs: int = 30, outside: float = 0.005) -> dict[str, Band]:
    """Bands from all of ``good_docs``, by language and by script; see :func:`bands_of`."""
    texts = good_docs.select(F.col(text_col).alias("body"), F.col(lang_col).alias("lang"))
    return bands_of(measure_texts(texts, tokenizer_model, "body").drop("body"), min_docs, outside)


def bands_of(measured: DataFrame, min_docs: int = 30, outside: float = 0.005) -> dict[str, Band]:
    """Bands from the measures and ``lang`` of good texts, by language and by script.

    Every limit leaves the share ``outside`` of a language's texts beyond it, so single odd
    texts do not move it.  Languages and scripts with fewer than ``min_docs`` texts get no band.
    A script's band spans the usual values of all its languages.
    """
    # Quantiles are exact over rounded values; there are few of these however many texts there are.
    texts = measured.where(~_base_failed(MIN_WORDS, MAX_REPEAT_PERCENT)).select(
        "lang", "script", "n_tokens", F.coalesce("lang", F.lit("")).alias("tongue"),
        *[F.round(c, MEASURE_DECIMALS).alias(c) for c in ("chars_per_token", "byte_share", "relative_entropy")],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {name: band for column in ("script", "lang") for name, band in _bands_by(texts, column, min_docs, outside)}
    finally:
        texts.unpersist()


def _bands_by(texts: DataFrame, column: str, min_docs: int, outside: float) -> list[tuple[str, Band]]:
    """The band of each value of ``column``, as wide as the usual values of its languages lie apart."""
    texts = texts.where(F.col(column).isNotNull())
    usual = texts.groupBy(F.col(column).alias("of"), F.col("tongue").alias("in")).agg(
        F.median("chars_per_token").alias("usual"))
    stray = F.round((F.col("chars_per_token") - F.col("usual")) * F.sqrt("n_tokens"), STRAY_DECIMALS)
    limits = (texts.join(F.broadcast(usual), (F.col(column) == F.col("of")) & (F.col("tongue") == F.col("in")))
              .groupBy("of").agg(
                  F.count("*").alias("texts"), F.min("usual").alias("low"), F.max("usual").alias("high"),
                  F.percentile(stray, F.lit(1 - outside)).alias("above"), F.percentile(stray, F.lit(outside)).alias("below"),
                  F.percentile("byte_share", F.lit(1 - outside)).alias("in_bytes"),
                  F.percentile("relative_entropy", F.lit(outside)).alias("entropy"))
              .where(F.col("texts") >= min_docs))
    # A text whose own value is the limit stays inside it, however that was rounded.
    measure, far = 10.0 ** -MEASURE_DECIMALS, 10.0 ** -STRAY_DECIMALS
    return [(r["of"], Band((r.low + r.high) / 2, r.above + far, (r.high - r.low) / 2 + measure, r.in_bytes + BYTE_SLACK,
                           r.entropy - measure, far - r.below)) for r in limits.collect()]


def judge_quality(docs: DataFrame, tokenizer_model: str, bands: dict[str, Band] | None = None,
                  text_col: str = "text", lang_col: str = "lang", min_words: int = MIN_WORDS,
                  max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and the verdict ``kept``.

    ``bands`` holds the bands of languages and scripts; texts of other languages, or without
    one, are judged by their main script.  Null and empty texts have no words and fail.
    """
    return judge_measures(measure_texts(docs, tokenizer_model, text_col), bands, lang_col, min_words, max_repeat_percent)


def judge_measures(measured: DataFrame, bands: dict[str, Band] | None = None, lang_col: str = "lang",
                   min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """Texts that were measured before, with ``base_failed`` and ``kept``."""
    def fits(band: Band) -> Column:
        above = F.lit(band.leeway) + F.lit(band.spread) / F.sqrt("n_tokens")
        below = F.lit(band.leeway) + F.lit(
            band.spread if band.spread_below is None else band.spread_below) / F.sqrt("n_tokens")
        return (F.col("chars_per_token").between(band.usual - below, band.usual + above)
                & (F.col("byte_share") <= band.max_byte_share)
                & (F.col("relative_entropy") >= band.min_relative_entropy))

    within = F.when(F.lit(False), F.lit(False))
    scripts = {name: (bands or {}).get(name, band) for name, band in SCRIPT_BANDS.items()}
    languages = {name: band for name, band in (bands or {}).items() if name not in scripts}
    for column, group in ((lang_col, languages), ("script", scripts)):
        for name, band in group.items():
            within = within.when(F.col(column) == name, fits(band))
    failed = _base_failed(min_words, max_repeat_percent)
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(within, F.lit(False))))
