"""Chat formatting in budgeted windows.

Prefix sums of turn tokens cut a conversation into windows of whole turns. Every window
repeats the system turn and a limited stretch of history. The loss mask covers each
assistant turn once: in the window that it belongs to, not where it is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
#: Control strings of common chat templates, broken up wherever a text holds them.
CONTROL = r"\\|<(?=\||s>|/s>|<SYS>>|</SYS>>)|\[(?=/?INST\])"
ROLE_MARK = r"(?s)^<\|((?:[^|\\]++|\\.)*+)\|>"


def escape(text: Column) -> Column:
    """Puts a backslash after each backslash and after the first character of each control string."""
    return F.regexp_replace(text, CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_tokens(text: Column) -> Column:
    """Tokens of a turn, counted as runs of letters, digits or single other signs, and one for its marks."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]")) + 1


def _same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join in which null keys meet; the keys stay once."""
    right = right.withColumnsRenamed({k: f"{k}_r" for k in keys})
    on = [left[k].eqNullSafe(right[f"{k}_r"]) for k in keys]
    return left.join(right, on, how).drop(*[f"{k}_r" for k in keys])


def placed_turns(turns: DataFrame, block: int = 512) -> DataFrame:
    """Adds ``ord`` (place in the conversation), ``before`` (tokens of earlier turns but the system's) and ``system_tokens``.

    Sums run within blocks of turn numbers; a small table of carries joins them, so a very
    long conversation is spread over tasks.
    """
    rows = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumns({"block": F.floor(F.col("turn") / block), "tokens": turn_tokens(F.col("text")).cast("long")})
    rows = rows.withColumn("weight", F.when(F.col("role") == "system", 0).otherwise(F.col("tokens")))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"ord": F.count("*").over(within), "before": F.coalesce(F.sum("weight").over(within), F.lit(0))})
    sums = rows.groupBy("conv_id", "block").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w"), F.sum(F.when(F.col("role") == "system", F.col("tokens"))).alias("s")
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carries = sums.select(
        "conv_id",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("w0"),
        F.coalesce(F.sum("s").over(Window.partitionBy("conv_id")), F.lit(0)).alias("system_tokens"),
    )
    joined = _same(rows, carries, ["conv_id", "block"])
    return joined.withColumns({"ord": F.col("ord") + F.col("n0"), "before": F.col("before") + F.col("w0")}).drop("n0", "w0", "block", "weight")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Formatted windows of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (rising with the turns), text, n_turns (own turns), n_repeated
    (leading turns repeated from earlier) and loss_spans (start and end in code points of each
    own assistant text). A window holds at most ``budget`` tokens, unless the system turn and one
    other turn together are longer: texts are never cut. History gives way to a window's own turns. Turns come in the order of turn, role and text;
    repeated rows are turns of their own, a null turn comes first, null roles and texts count as
    empty, and rows without a conv_id form one conversation. Other columns are ignored.
    """
    free = budget - F.col("system_tokens")
    stride = F.greatest(free - F.least(F.lit(history), F.floor(free / 2)), F.lit(1))
    placed = placed_turns(turns).withColumn("stride", stride).withColumn("after", F.col("before") + F.col("tokens"))
    first, last = F.floor(F.col("before") / F.col("stride")), F.floor((F.col("after") - 1) / F.col("stride"))
    system = F.col("role") == "system"
    # Turns inside one stride share a window; a turn across a border has its own, between the two.
    own = placed.withColumn("window", F.when(system | (first == last), 2 * first).otherwise(2 * first + 1))
    own = own.withColumn("repeated", F.lit(False))
    kept = ["conv_id", "window", "ord", "role", "text", "repeated"]

    starts = own.where(~system).groupBy("conv_id", "window").agg(
        F.min("before").alias("start"), F.min("stride").alias("stride"), F.least(F.lit(history), F.min(free) - F.sum("tokens")).alias("room")
    )
    starts = starts.withColumn("slot", F.floor(F.col("start") / F.col("stride"))).drop("stride")
    reach = F.sequence(F.floor(F.col("after") / F.col("stride")), F.floor((F.col("before") + history) / F.col("stride")))
    recent = placed.where(~system & (F.col("tokens") <= history)).withColumn("slot", F.explode(reach)).withColumn("repeated", F.lit(True))
    past = _same(recent, starts, ["conv_id", "slot"]).where((F.col("after") <= F.col("start")) & (F.col("before") + F.col("room") >= F.col("start")))
    heads = own.where(system).select("conv_id", "ord", "role", "text", F.col("window").alias("own_window"), F.lit(True).alias("repeated"))
    heads = _same(starts.select("conv_id", "window"), heads, ["conv_id"]).where("window > own_window")

    pieces = own.select(*kept).unionByName(past.select(*kept)).unionByName(heads.select(*kept))
    mark = F.concat(F.lit("<|"), F.regexp_replace("role", r"[\\|<>]", r"\\$0"), F.lit("|>"))
    pieces = pieces.withColumns({"mark": mark, "body": escape(F.col("text"))}).withColumn("piece", F.concat("mark", "body", F.lit(END)))
    before = Window.partitionBy("conv_id", "window").orderBy(F.col("repeated").desc(), "ord").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("mark")
    pieces = pieces.withColumn("start", start).withColumn("end", F.col("start") + F.length("body"))
    learnt = (F.col("role") == "assistant") & ~F.col("repeated")
    return (
        pieces.groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("pieces"),
            F.sum(F.when(F.col("repeated"), 0).otherwise(1)).alias("n_turns"),
            F.sum(F.when(F.col("repeated"), 1).otherwise(0)).alias("n_repeated"),
            F.array_sort(F.collect_list(F.when(learnt, F.struct("start", "end")))).alias("loss_spans"),
        )
        .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "n_turns", "n_repeated", "loss_spans")
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted window, as an array of (role, text)."""
    pieces = F.filter(F.split(text, r"<\|end\|>", -1), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.regexp_extract(p, ROLE_MARK, 1)).alias("role"), unescape(F.regexp_replace(p, ROLE_MARK, "")).alias("text")
        ),
    )


def conversation_digests(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """What a trainer reads back from the formatted windows, per conversation.

    n_turns and turns_sha256 cover role and text of every turn in order; loss_chars and
    loss_sha256 cover the unescaped text under the loss mask; formatted_chars counts all windows.
    """
    windows = chat_windows(turns, budget, history)
    own = F.slice(read_turns(F.col("text")), F.col("n_repeated").cast("int") + 1, F.col("n_turns").cast("int"))
    said = F.array_join(F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    parts = windows.select(
        "conv_id", "window", F.size(own).alias("n"), said.alias("said"), F.array_join(masked, "").alias("loss"), F.length("text").alias("chars")
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", "said", "loss"))).alias("parts"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    loss = F.array_join("parts.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
