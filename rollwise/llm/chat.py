"""Chat formatting into token-budgeted training windows.

A conversation's turns are cut into windows at turn boundaries, chosen from prefix
sums of the turns' token counts. Each window starts with the system turn in force and a
limited stretch of the turns since for context, and goes on with new turns. The loss mask
covers the assistant texts among the new turns only, so every target counts once.

Everything is DataFrame expressions; a turn is written ``<s>role newline text</s>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.operators.sequence import ordered_scan

#: Strings with a meaning in chat templates, whatever number of backslashes they carry already.
CONTROL = r"(</?s|\[/?INST)(\\*)([>\]])"
ESCAPED = r"(</?s|\[/?INST)(\\*)\\([>\]])"
OPEN, CLOSE = "<s>", "</s>"
#: Tokens that the marks around a turn count for.
MARKS = 4
#: Budgets of tokens in the section of a conversation that one task formats at a time.
SECTION = 64


def escape(text: Column) -> Column:
    """Give every control string one more backslash before its end, so that none is left."""
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1$2\\$3"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def token_estimate(text: Column) -> Column:
    """A token for every four characters, and those of the marks."""
    return (F.ceil(F.length(text) / 4) + MARKS).cast("long")


def place_turns(turns: DataFrame, section: int, history: int) -> DataFrame:
    """Number the turns of each conversation and deal them into sections of ``section`` tokens.

    A section also gets what its first windows repeat, as rows that are not its ``own``: the
    system turn in force, and the turns of the last ``history`` tokens before it.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", token_estimate(F.col("text")))
    stretch = F.coalesce(F.floor(F.col("turn") / 256).cast("long"), F.lit(-(1 << 63)))
    rows = ordered_scan(rows, ["conv_id"], [F.col("turn"), F.col("role"), F.col("text")], stretch, running=["tokens"], position="pos")
    rows = rows.withColumn("before", F.col("cum_tokens") - F.col("tokens")).withColumn("section", F.floor(F.col("before") / section))

    turn = F.struct("pos", "before", "tokens", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy("conv_id", "section").agg(F.max(F.when(F.col("role") == "system", turn)).alias("t"))
    system = latest.select("conv_id", "section", F.last("t", ignorenulls=True).over(earlier).alias("t")).filter("t is not null")
    near_end = F.col("before") >= (F.col("section") + 1) * section - history
    own = F.struct(F.col("section"), F.lit(True).alias("own"))
    ahead = F.struct((F.col("section") + 1).alias("section"), F.lit(False).alias("own"))
    dealt = rows.select("conv_id", turn.alias("t"), F.explode(F.when(near_end, F.array(own, ahead)).otherwise(F.array(own))).alias("to"))
    return dealt.select("conv_id", "to.section", "t.*", "to.own").unionByName(system.select("conv_id", "section", "t.*", F.lit(False).alias("own")))


def choose_windows(turns: Column, budget: int, history: int) -> Column:
    """The windows of a section: places in ``turns`` of the system turn (0: none), the first repeated turn and the first new one.

    A window takes new turns as long as they fit. Its history follows the system turn and
    leaves room for the first new turn; a window that opens with a system turn repeats nothing.
    """
    none = F.array().cast("array<struct<system: int, low: int, first: int>>")
    state = F.struct(none.alias("windows"), F.lit(0).cast("long").alias("used"), F.lit(0).alias("system"), F.lit(0).alias("at"))

    def step(s: Column, t: Column) -> Column:
        at, is_system = s["at"] + 1, t["role"] == "system"
        held = F.when(is_system, 0).otherwise(s["system"])
        kept = F.get(turns, held - 1)
        system_tokens = F.coalesce(kept["tokens"], F.lit(0))
        room = F.when(is_system, 0).otherwise(F.greatest(F.lit(0), F.least(F.lit(history), budget - system_tokens - t["tokens"])))
        since = F.greatest(t["before"] - room, F.coalesce(kept["before"] + kept["tokens"], F.lit(0)))
        low = F.size(F.filter(turns, lambda x: x["before"] < since)) + 1
        repeated = t["before"] - F.get(turns, low - 1)["before"]
        opened = F.struct(
            F.concat(s["windows"], F.array(F.struct(held.alias("system"), low.alias("low"), at.alias("first")))).alias("windows"),
            (system_tokens + repeated + t["tokens"]).alias("used"),
        )
        joins = ~t["own"] | ((s["used"] > 0) & (s["used"] + t["tokens"] <= budget))
        same = F.struct(s["windows"].alias("windows"), (s["used"] + F.when(t["own"], t["tokens"]).otherwise(0)).alias("used"))
        after = F.when(joins, same).otherwise(opened)
        return F.struct(after["windows"].alias("windows"), after["used"].alias("used"), F.when(is_system, at).otherwise(s["system"]).alias("system"), at.alias("at"))

    return F.aggregate(turns, state, step, lambda s: s["windows"])


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as (conv_id, window, formatted, spans).

    A window holds at most ``budget`` tokens, repeated turns included, unless its system turn
    and one new turn alone are longer, and ends where the next turn doesn't fit. Whole turns
    from the last ``history`` tokens are repeated where they leave room for a new one.
    ``window`` is the place of the first new turn. ``spans`` lists the turns in ``formatted``:
    pos (place in the conversation, from 1), role, start (from 1) and length of the escaped
    text, repeated, and loss, the mask.

    A conversation is formatted in sections of SECTION budgets, so that no task holds a huge
    one; the last window of a section may have room left.

    Null texts and roles are empty. Turns are ordered by turn, role and text, a null turn
    first; repeated rows are turns of their own; rows with a null conv_id form one conversation.
    """
    rows = place_turns(turns, SECTION * max(budget, history), history)
    sections = rows.groupBy("conv_id", "section").agg(F.array_sort(F.collect_list(F.struct("pos", "before", "tokens", "own", "role", "text"))).alias("turns"))
    sections = sections.withColumn("windows", choose_windows(F.col("turns"), budget, history))

    def written(t: Column, again: bool) -> Column:
        loss = F.lit(False) if again else t["role"] == "assistant"
        head = F.concat(F.lit(OPEN), escape(t["role"]), F.lit("\n"))
        return F.struct(t["pos"].alias("pos"), t["role"].alias("role"), head.alias("head"), escape(t["text"]).alias("body"), F.lit(again).alias("repeated"), loss.alias("loss"))

    def pieces(w: Column, i: Column) -> Column:
        end = F.coalesce(F.get("windows", i + 1)["first"], F.size("turns") + 1)
        system = F.slice("turns", F.greatest(w["system"], F.lit(1)), F.least(w["system"], F.lit(1)))
        repeated = F.concat(system, F.slice("turns", w["low"], w["first"] - w["low"]))
        new = F.slice("turns", w["first"], end - w["first"])
        return F.concat(F.transform(repeated, lambda t: written(t, True)), F.transform(new, lambda t: written(t, False)))

    place = F.transform("windows", lambda w: F.get("turns", w["first"] - 1)["pos"].cast("long"))
    written_windows = F.arrays_zip(place.alias("window"), F.transform("windows", pieces).alias("pieces"))
    windows = sections.select("conv_id", F.explode(written_windows).alias("w")).select("conv_id", F.col("w.window").alias("window"), F.col("w.pieces").alias("pieces"))
    windows = windows.withColumn("sizes", F.transform("pieces", lambda p: F.length(p["head"]) + F.length(p["body"]) + len(CLOSE)))

    def span(p: Column, i: Column) -> Column:
        start = F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(1), lambda total, n: total + n) + F.length(p["head"])
        return F.struct(p["pos"].alias("pos"), p["role"].alias("role"), start.alias("start"), F.length(p["body"]).alias("length"), p["repeated"].alias("repeated"), p["loss"].alias("loss"))

    formatted = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    return windows.select("conv_id", "window", formatted.alias("formatted"), F.transform("pieces", span).alias("spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read the new turns back from formatted windows: (conv_id, pos, role, text, loss, window_chars).

    ``window_chars`` is the window's length at its first new turn and 0 at the others.
    """
    spans = windows.select("conv_id", "window", "formatted", F.explode("spans").alias("span")).filter("not span.repeated")
    text = unescape(F.substr("formatted", F.col("span.start"), F.col("span.length")))
    size = F.when(F.col("span.pos") == F.col("window"), F.length("formatted")).otherwise(0)
    return spans.select("conv_id", "span.pos", "span.role", text.alias("text"), "span.loss", size.alias("window_chars"))


def format_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and sum up each: its turns, its loss mask and its size."""
    turn = F.struct("pos", "role", "text", "loss")
    read = read_windows(format_windows(turns)).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.sum("window_chars").alias("formatted_chars"))
    targets = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )
