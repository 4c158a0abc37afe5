"""Format conversations as training texts of a limited token count, with a loss mask.

Each turn becomes ``<|im_start|>role``, a line end, its text and ``<|im_end|>`` with a line
end.  A conversation over the budget is cut between turns into windows.  Running token
counts choose where: they are divided into equal blocks, and turns that end in one block make
a window.  Later windows repeat the opening system turn and a few turns of history, which
carry no loss; each assistant text is under the loss mask once, where it is new.

No step but reading back holds a whole conversation: counts run over stretches of it, and
texts are gathered per window.

Control strings inside texts are escaped: between ``<`` and ``|``, with any backslashes
there already, one more backslash is put.  ``unescape`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from swipeguard.llm.native import bind

#: Turn numbers whose token counts are summed up together, and the stretch of turns without a number.
STRETCH, NO_TURN = 1024, -(1 << 30)
#: Copies of a system turn that a conversation's windows are joined with.
SPREAD = 16
START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|im_break|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame, budget: int = 8192, history_turns: int = 2,
                         tokens_col: str | None = None) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``text``, ``repeated_turns``, ``loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  ``tokens_col`` may
    name one with the token count of each formatted turn; without it, its UTF-8 bytes count,
    which no tokenizer exceeds.  No window is over ``budget`` unless a single turn is: no text is
    cut.  A quarter of the budget is kept for the system turn and one for history; what doesn't
    fit there isn't repeated.  Every ``STRETCH`` turn numbers, a window starts without history.

    Window numbers ascend within a conversation.  ``repeated_turns`` of the window's turns lead it
    and are known from earlier windows.  ``loss_spans`` are ``(start, length)`` in characters of
    ``text``.  Null roles and texts count as empty, null turn numbers come first, and turns of
    equal number are ordered by role and text; repeated rows all stay.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    tokens = F.col(tokens_col) if tokens_col else F.octet_length("head") + F.octet_length("body") + len(END)
    share = budget // 4
    block = max(1, share)  # a window's turns end in one block and start in it or the one before
    shown = turns.select("conv_id", "turn", role.alias("role"), text.alias("raw"), head.alias("head"),
                         escape(text).alias("body"), *([tokens_col] if tokens_col else []))
    shown = shown.select("conv_id", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(NO_TURN)).alias("stretch"),
                         "turn", "role", "raw", "head", "body", tokens.cast("long").alias("tokens"))
    opening = F.min(F.struct(F.col("stretch"), F.col("turn"), F.col("role"), F.col("raw"), F.col("head"), F.col("body"),
                             F.col("tokens")))
    system = (shown.groupBy("conv_id").agg(opening.alias("opening"))
              .where((F.col("opening.role") == "system") & (F.col("opening.tokens") <= share)))

    order = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "raw")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A turn longer than a block has a window to itself.
    placed = (shown.withColumn("place", F.row_number().over(order))
              .withColumn("span", F.struct(F.floor((before + F.col("tokens") - 1) / block).alias("block"),
                                           (F.col("tokens") > block).alias("long")))
              .withColumn("opens", ~F.col("span").eqNullSafe(F.lag("span").over(order))))
    numbered = placed.withColumn("window", F.shiftleft("stretch", 32) + F.max(F.when(F.col("opens"), F.col("place")))
                                 .over(order.rowsBetween(Window.unboundedPreceding, 0)))
    uses = [F.struct("window", F.lit(True).alias("new"))]
    length = F.lit(0).cast("long")
    for ahead in range(1, history_turns + 1):  # this turn and those up to the window that it leads
        length = length + (F.col("tokens") if ahead == 1 else F.lead("tokens", ahead - 1).over(order))
        leads = F.coalesce(F.lead("opens", ahead).over(order), F.lit(False)) & (length <= share)
        uses.append(F.when(leads, F.struct(F.lead("window", ahead).over(order).alias("window"), F.lit(False).alias("new"))))
    used = (numbered.withColumn("uses", F.array(*uses))
            .withColumn("use", F.explode(F.filter("uses", lambda use: use.isNotNull())))
            .select("conv_id", "use.window", F.struct("place", "use.new", "turn", "role", "head", "body").alias("entry")))
    windows = used.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("entry")).alias("shown"))

    # The system turn leads all windows but the first, where it is new; one that is history already moves up.
    part = F.pmod(F.xxhash64("window"), F.lit(SPREAD)).alias("part")
    leads = system.select(F.col("conv_id").alias("of"), "opening", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("of_part"))
    windows = windows.select("*", part).join(
        leads, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), "left")
    first = (F.shiftright("window", 32) == F.col("opening.stretch")) & (F.col("shown")[0].place == 1)
    lead = F.when(F.col("opening").isNotNull() & ~first, F.array(F.struct(
        F.lit(0).alias("place"), F.lit(False).alias("new"), F.col("opening.turn"), F.col("opening.role"),
        F.col("opening.head"), F.col("opening.body")))).otherwise(F.slice("shown", 1, 0))
    windows = windows.select("conv_id", "window", F.concat(lead, "shown").alias("shown"))

    # Where each turn begins in the window's text; a window has few turns, so this stays short.
    lengths = F.aggregate("shown", F.array(F.lit(0)), lambda acc, t: F.concat(acc, F.array(
        F.element_at(acc, -1) + F.length(t["head"]) + F.length(t.body) + len(END))))
    windows = windows.withColumn("places", lengths)
    spans = F.filter(
        F.transform("shown", lambda t, at: F.struct(
            F.when(t.new & (t.role == "assistant"), F.get(F.col("places"), at) + F.length(t["head"])).alias("start"),
            F.length(t.body).alias("length"))), lambda s: s.start.isNotNull())
    rendered = F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t.body, F.lit(END))), "")
    return windows.select("conv_id", "window", rendered.alias("text"),
                          F.size(F.filter("shown", lambda t: ~t.new)).alias("repeated_turns"), spans.alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations in formatted windows: one row with ``turns``, ``loss_text``, ``formatted_chars``.

    ``turns`` holds role and text of each turn once, in order; ``loss_text`` is all text under
    the loss mask, unescaped.
    """
    def parse(turn: Column) -> Column:
        cut = F.locate("\n", turn)
        return F.struct(
            unescape(F.replace(F.substring(turn, F.lit(len(START) + 1), cut - len(START) - 1),
                               F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substring(turn, cut + 1, F.length(turn))).alias("text"))

    parts = F.split("text", r"<\|im_end\|>\n")
    new = bind(parts, lambda p: F.slice(p, F.col("repeated_turns") + 1,
                                        F.size(p) - 1 - F.col("repeated_turns")))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("text"), s.start + 1, s.length))), "")
    read = windows.select("conv_id", F.struct(
        "window", F.transform(new, parse).alias("turns"), loss.alias("loss"),
        F.length("text").alias("chars")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select(
        "conv_id", F.flatten(F.transform("parts", lambda p: p.turns)).alias("turns"),
        F.array_join(F.transform("parts", lambda p: p.loss), "").alias("loss_text"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda acc, p: acc + p.chars).alias("formatted_chars"))
