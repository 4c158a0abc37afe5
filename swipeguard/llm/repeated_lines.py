"""Remove passages that repeat across or within documents, by windows of three sentences or lines.

Lines are broken at sentence ends, so a passage is also found inside long lines.  Every run of
three parts is hashed where it starts, so runs overlap.  A run that occurred earlier in the
corpus marks its parts; marked parts that touch or overlap merge into one span.  A span is cut
if it has enough words or three whole lines, as a few short sentences also repeat by chance.
The first copy of each run stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from swipeguard.llm.native import bind
from swipeguard.session import work_dir

WINDOW = 3
#: A run is common if it makes up more than one in this many copies, so there are fewer common runs than that.
COMMON_SHARE = 1000
#: Tasks that share the copies of a common run.
SPREAD = 64
#: Where lines are broken.  Plain strings, as a pattern with a look behind takes most of the time.
SENTENCE_ENDS = (". ", "! ", "? ", "\u3002")
#: Scripts written without spaces count a word per character.
UNSPACED = r"\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"


def _broken(text: Column) -> Column:
    """The text with a line end after each sentence; a line's last part may be blank."""
    for end in SENTENCE_ENDS:
        text = F.replace(text, F.lit(end), F.lit(end + "\n"))
    return text


def _half(long_hash: Column) -> Column:
    """The upper 32 bits of a hash."""
    return F.shiftright(long_hash, 32).cast("int")


def _runs(text: Column) -> Column:
    """Array of the text's runs: number of the first and last part, and two hashes as a 96-bit key.

    Blank lines take no part: a run skips them, and a cut takes those inside it along.
    """
    plain = F.replace(F.replace(_broken(text), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    lines = F.filter(
        F.transform(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line, at: F.struct(
            at.alias("at"), (line != "").alias("filled"), F.xxhash64(line).alias("hash"))),
        lambda line: line.filled)

    def run(found: Column, at: Column) -> Column:
        hashes = [found[at + step].hash for step in range(WINDOW)]
        return F.struct(found[at].at.alias("first"), found[at + (WINDOW - 1)].at.alias("last"),
                        F.xxhash64(*hashes).alias("key"),
                        _half(F.xxhash64(F.lit(1), *reversed(hashes))).alias("check"))

    return bind(lines, lambda found: F.when(
        F.size(found) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(found) - WINDOW), lambda at: run(found, at))))


def _parts(text: Column) -> Column:
    """Array of the text's sentences with their line number, and whether they begin and end the line."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, number: bind(
        F.split(_broken(line), "\n"), lambda parts: F.transform(parts, lambda part, at: F.struct(
            number.alias("line"), part.alias("text"), (at == 0).alias("begins"),
            (at >= F.size(parts) - F.when(F.trim(F.element_at(parts, -1)) == "", 2).otherwise(1)).alias("ends"))))))


def _spans(parts: Column, runs: Column, min_words: int) -> Column:
    """The sorted runs merged where they touch or overlap, without spans too short to cut."""
    firsts = F.filter(runs, lambda run, at: (at == 0) | (run.first > F.get(runs, at - 1).last + 1))
    lasts = F.filter(runs, lambda run, at: (at == F.size(runs) - 1) | (F.get(runs, at + 1).first > run.last + 1))
    merged = F.zip_with(firsts, lasts, lambda a, b: F.struct(a.first.alias("first"), b.last.alias("last")))

    def long_enough(inside: Column) -> Column:
        words = F.aggregate(inside, F.lit(0), lambda total, part: total + F.regexp_count(part.text, F.lit(WORD)))
        ends = F.size(F.filter(inside, lambda part: part.ends & (F.trim(part.text) != "")))
        return (words >= min_words) | (ends - F.when(inside[0].begins, 0).otherwise(1) >= WINDOW)

    return F.filter(merged, lambda span: bind(
        F.slice(parts, span.first + 1, span.last - span.first + 1), long_enough))


def _without(parts: Column, cuts: Column) -> Column:
    """The parts outside the cuts, which are sorted spans of part numbers."""
    count = F.size(cuts)
    gaps = F.transform(F.sequence(F.lit(0), count), lambda at: F.struct(
        F.when(at == 0, 0).otherwise(F.get(cuts, at - 1).last + 1).alias("start"),
        F.when(at == count, F.size(parts)).otherwise(F.get(cuts, at).first).alias("stop")))
    return F.flatten(F.transform(F.filter(gaps, lambda gap: gap.stop > gap.start),
                                 lambda gap: F.slice(parts, gap.start + 1, gap.stop - gap.start)))


def _kept_lines(text: Column, runs: Column, min_words: int) -> Column:
    """What is left of the text, and the number of its lines; a line that loses all its parts goes."""
    def joined(kept: Column) -> Column:
        opens = F.transform(kept, lambda part, at: (at > 0) & (part.line != F.get(kept, at - 1).line))
        return F.struct(
            F.array_join(F.zip_with(kept, opens, lambda part, new: F.concat(
                F.when(new, "\n").otherwise(""), part.text)), "").alias("text"),
            F.when(F.size(kept) == 0, 0).otherwise(F.size(F.filter(opens, lambda new: new)) + 1).alias("lines"))

    def without_loose_ends(kept: Column) -> Column:  # the blank rest of a line whose sentences are cut
        return F.filter(kept, lambda part, at: part.begins | (F.trim(part.text) != "")
                        | ((at > 0) & (part.line == F.get(kept, at - 1).line)))

    return bind(_parts(text), lambda parts: bind(runs, lambda found: bind(
        _spans(parts, found, min_words), lambda cuts: bind(
            bind(_without(parts, cuts), without_loose_ends), joined))))


def _repeated_runs(runs: DataFrame) -> DataFrame:
    """The runs that occur more than once: key, number of copies and smallest document id; stored for reuse."""
    spark = runs.sparkSession
    counted = (runs.groupBy("key", "check").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
               .where("copies > 1"))
    path = work_dir(spark, "repeated-runs")
    counted.write.parquet(path)
    return spark.read.schema(counted.schema).parquet(path)


def _copies(runs: DataFrame) -> DataFrame:
    """All copies of repeated runs with the ``first_id`` that holds one; common runs are spread over tasks."""
    repeated = _repeated_runs(runs)
    total = repeated.agg(F.sum("copies")).first()[0] or 0
    is_common = F.col("copies") * COMMON_SHARE > total
    common = repeated.where(is_common).select("key", "check", F.lit(True).alias("common"))
    part = F.when(F.col("common"), F.pmod("print", F.lit(SPREAD))).otherwise(0).alias("part")
    parts = F.when(is_common, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return (runs.join(F.broadcast(common), ["key", "check"], "left").select(*runs.columns, part)
            .join(repeated.select("key", "check", "first_id", F.explode(parts).alias("part")).hint("shuffle_hash"),
                  ["key", "check", "part"]))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 25) -> DataFrame:
    """``docs`` with later copies of passages cut from the text, and ``removed_lines``.

    A passage has three sentences or lines in a row, and ``min_words`` words or three whole
    lines.  ``removed_lines`` counts lines gone whole; one that keeps a sentence is not among
    them.  Earlier means a smaller id (null ids come last), then an earlier place.  A copy that
    overlaps the first one in the same text stays.  Sentences are compared without white space at
    their ends.  Texts with fewer than three sentences, empty and null ones are unchanged.  Rows
    with the same id lose no lines to each other.  A column named ``removed_lines`` is replaced.
    """
    ident = F.col(id_col).alias("id")
    print_of = _half(F.xxhash64(F.col(text_col))).alias("print")
    runs = docs.select(ident, print_of, F.explode(_runs(F.col(text_col))).alias("run")).select(
        "id", "print", "run.*")
    # In the document that comes first, a copy goes only if it lies behind the first one there.
    here = Window.partitionBy("id", "print", "key", "check")
    cuts = (_copies(runs).repartition("id", "print").withColumn("until", F.min("last").over(here))
            .where(~F.col("id").eqNullSafe(F.col("first_id")) | (F.col("first") > F.col("until")))
            .groupBy("id", "print")
            .agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("cuts"))
            .select(F.col("id").alias("cut_id"), F.col("print").alias("cut_print"), "cuts"))
    marked = docs.drop("removed_lines").select(F.struct("*").alias("row"), ident, print_of)
    joined = marked.join(cuts.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("cut_id"))
                         & (F.col("print") == F.col("cut_print")), "left")
    text = F.col("row").getField(text_col)
    kept = joined.select("row", F.when(F.col("cuts").isNotNull(), _kept_lines(text, F.col("cuts"), min_words)).alias("kept"))
    return kept.select(
        *[F.coalesce("kept.text", F.col("row").getField(text_col)).alias(text_col)
          if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size(F.split(text, "\n")) - F.col("kept.lines"), F.lit(0)).cast("long").alias("removed_lines"))
