"""Personal data in texts: fixed patterns, and identifiers found by bootstrapped contexts.

The fixed patterns find mail addresses, IP addresses, card and phone numbers. Their
finds are the seeds of a graph that links the last word and the last two words before an
identifier with the identifiers seen there. Scores pass between both sides for a few rounds; contexts that
keep a high score then reveal identifiers that no fixed pattern covers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import bring_back, set_aside
from gridcast.llm.quality import bound
from gridcast.session import work_dir

# Possessive quantifiers and look-behinds keep the matches of the plain patterns
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and so on, without rescanning long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Parts of words, without the signs that set values off, that hold a digit.
IDENTIFIER = r"(?<![^\s=:\"'(),;<>\[\]])[^\s=:\"'(),;<>\[\]0-9]*+[0-9][^\s=:\"'(),;<>\[\]]*+"
#: The last word or two before an identifier.
LEAD = r"(?:\p{L}++[^\p{L}]++)?\p{L}++[^\p{L}]*+$"
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,end:int,value:string,lead:string>>"
#: How many spans are walked, and how many characters are cut, at a time.
BLOCK, PIECE = 384, 4096


def walked(items: Column, first: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` gives out on its way over ``items``, as one array of type ``kind``.

    ``step`` takes a carried value, which starts as ``first``, and an item. It returns the next carried
    value and an array to give out. Items are walked in blocks, so that no item copies all that was given
    out before.
    """
    none = F.array().cast(kind)

    def one(state: Column, item: Column) -> Column:
        carried, more = step(state["carried"], item)
        return F.struct(carried.alias("carried"), F.concat(state["out"], more).alias("out"))

    def block(state: Column, own: Column) -> Column:
        end = F.aggregate(own, F.struct(state["carried"].alias("carried"), none.alias("out")), one)
        return bound(end, lambda e: F.struct(e["carried"].alias("carried"), F.concat(state["out"], F.array(e["out"])).alias("out")))

    def blocks(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK).cast("int")), lambda i: F.slice(own, i * BLOCK + 1, F.lit(BLOCK)))

    start = F.struct(first.alias("carried"), F.array().cast(f"array<{kind}>").alias("out"))
    return F.flatten(F.aggregate(bound(items, blocks), start, block, lambda s: s["out"]))


def found(text: Column, pattern: str, trigger: str, least: int) -> Column:
    """Array of (start, end, value, lead) for all matches of ``least`` or more characters; ``lead`` is up to 80 characters before each.

    Matches and the texts between them alternate, so running lengths give the positions in
    code points. ``trigger`` is a cheap test that every text with a match passes.
    """
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        values,
        between,
        lambda v, b: F.struct(v.alias("value"), F.length(b).alias("gap"), F.length(v).alias("size"), F.right(b, F.lit(80)).alias("lead")),
    )
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())

    def place(at: Column, p: Column) -> tuple[Column, Column]:
        start = at + p["gap"]
        span = F.struct(start.alias("start"), (start + p["size"]).alias("end"), p["value"].alias("value"), p["lead"].alias("lead"))
        return start + p["size"], F.when(p["size"] >= least, F.array(span)).otherwise(F.array().cast(SPANS))

    return F.when(text.rlike(trigger), walked(pairs, F.lit(0), SPANS, place)).otherwise(F.array().cast(SPANS))


def apart(others: Column, base: Column) -> Column:
    """Those of ``others``, which don't overlap each other, that overlap no span of ``base``.

    Both are walked together by their starts. One of ``others`` waits until the next of them
    comes, since a span of ``base`` may still start inside it.
    """
    none = F.array().cast(SPANS)

    def marked(spans: Column, is_base: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(is_base).alias("base"), s.alias("span")))

    def meet(state: Column, e: Column) -> tuple[Column, Column]:
        span, waiting = e["span"], state["waiting"]
        hit = F.filter(waiting, lambda w: w["end"] <= span["start"])
        fits = F.when(span["start"] >= state["reach"], F.array(span)).otherwise(none)
        after = F.struct(
            F.when(e["base"], F.greatest(state["reach"], span["end"])).otherwise(state["reach"]).alias("reach"),
            F.when(e["base"], hit).otherwise(fits).alias("waiting"),
        )
        return after, F.when(e["base"], none).otherwise(waiting)

    # A last item past all texts lets the last waiting one go.
    last = F.struct(*[F.lit(v).cast(t).alias(n) for n, v, t in (("start", 2**31 - 1, "int"), ("end", 2**31 - 1, "int"), ("value", None, "string"), ("lead", None, "string"))])
    events = F.concat(F.array_sort(F.concat(marked(base, True), marked(others, False))), marked(F.array(last), False))
    return walked(events, F.struct(F.lit(0).alias("reach"), none.alias("waiting")), SPANS, meet)


def passes_luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each fixed kind; finds that fail their kind's check are dropped."""

    def digits(v: Column) -> Column:
        return F.regexp_replace(v, "[^0-9]", "")

    def small(part: Column) -> Column:
        part = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255)

    def card(v: Column) -> Column:
        return F.when(F.length(digits(v)).between(13, 19), passes_luhn(digits(v))).otherwise(F.lit(False))

    return {
        "email": found(text, EMAIL, "@", 3),
        "ip": F.filter(found(text, IP, r"[0-9]\.[0-9]", 7), lambda s: F.forall(F.split(s["value"], r"\."), small)),
        "card": F.filter(found(text, CARD, "[0-9][ -]?[0-9]", 13), lambda s: card(s["value"])),
        "phone": F.filter(found(text, PHONE, r"\+[0-9]", 10), lambda s: F.length(digits(s["value"])).between(9, 15)),
    }


def contexts(lead: Column) -> Column:
    """The last word of ``lead`` and, if there are two, its last two, in lower case; null if it has none."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_extract(lead, LEAD, 0)), r"[^\p{L}]+", " "))
    return F.when(words != "", F.array_distinct(F.array(F.substring_index(words, " ", -1), words)))


def trusted_contexts(seen: DataFrame, rounds: int = 3, least_score: float = 0.6, least_seeds: int = 5) -> DataFrame:
    """Contexts that mostly precede personal data, from ``seen`` (context, value, seed).

    A context's score is the mean trust of the distinct values it precedes, smoothed by
    one untrusted value. A value is trusted fully as a seed, otherwise as much as the mean of its contexts'
    scores. Contexts that reach ``least_score`` with at least ``least_seeds`` distinct seeds are trusted.
    The values they reveal are the seeds of the next generation, in which they count without the ``rounds`` of
    shared trust, so that errors don't spread; generations follow until one trusts no new context.
    """
    edges = seen.groupBy("context", "value").agg(F.max("seed").alias("seed")).checkpoint()
    good, known = _scored(edges, rounds).where((F.col("score") >= least_score) & (F.col("n_seeds") >= least_seeds)).checkpoint(), 0
    while (n := good.count()) > known:
        known = n
        revealed = edges.where("not seed").join(good, "context").select("value").distinct().withColumn("revealed", F.lit(True))
        edges = edges.join(revealed, "value", "left").select("context", "value", (F.col("seed") | F.coalesce("revealed", F.lit(False))).alias("seed")).checkpoint()
        new = _scored(edges, 0).where((F.col("score") >= least_score) & (F.col("n_seeds") >= least_seeds))
        good = good.unionByName(new.join(good, "context", "left_anti")).checkpoint()
    return good.select("context", "score")


def _scored(edges: DataFrame, rounds: int) -> DataFrame:
    """Score and number of seeds of each context, after ``rounds`` in which scores pass to values and back."""
    trusted = edges.withColumn("trust", F.col("seed").cast("double"))
    for left in range(rounds, -1, -1):
        score = (F.sum("trust") / (F.count("*") + 1)).alias("score")
        scores = trusted.groupBy("context").agg(score, F.sum(F.col("seed").cast("int")).alias("n_seeds"))
        if left:
            given = edges.where("not seed").join(scores.where("n_seeds > 0"), "context").groupBy("value").agg(F.avg("score").alias("given"))
            trusted = edges.join(given, "value", "left").withColumn("trust", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("given", F.lit(0.0))))
    return scores


def personal_data(
    docs: DataFrame, rounds: int = 3, least_score: float = 0.6, least_seeds: int = 5, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Personal data spans of every row of ``docs`` (doc_id, text).

    Returns doc_id, text and one array of (start, end, value) per kind: email, ip, card, phone
    and context, the identifiers found by their context alone. Positions count code points, end
    exclusive. A null text is empty. Repeated rows stay repeated; of the other columns only those in ``carry`` are kept.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", "text", *carry).withColumn("text_key", F.xxhash64("text"))
    base = base.withColumns(base_spans(text)).withColumn("other", found(text, IDENTIFIER, "[0-9]", 6))
    free = apart(F.col("other"), F.concat(*KINDS))
    marked = base.where(F.coalesce(F.col("text"), F.lit("")).rlike("[0-9@]")).select(
        "doc_id", "text_key", F.transform(F.concat(*KINDS), lambda s: _mark(s, True)).alias("seeds"), F.transform(free, lambda s: _mark(s, False)).alias("others")
    )
    work = marked.select("doc_id", "text_key", F.explode(F.concat("seeds", "others")).alias("s")).select("doc_id", "text_key", "s.*").checkpoint()
    linked = work.withColumn("context", F.explode("contexts")).drop("contexts")
    good = trusted_contexts(linked.select("context", "value", "seed"), rounds, least_score, least_seeds)
    revealed = linked.where("not seed").join(good, "context").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "value"))).alias("context")
    )
    spans = {k: F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))) for k in KINDS}
    revealed = revealed.withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    on = base["doc_id"].eqNullSafe(revealed["id"]) & (base["text_key"] == revealed["key"])
    whole = base.withColumns(spans).join(revealed, on, "left")
    return whole.select("doc_id", "text", *carry, *KINDS, F.coalesce("context", F.array()).alias("context"))


def _mark(span: Column, seed: bool) -> Column:
    return F.struct(
        contexts(span["lead"]).alias("contexts"), span["value"].alias("value"), span["start"].alias("start"), span["end"].alias("end"), F.lit(seed).alias("seed")
    )


def redacted(text: Column, spans: dict[str, Column]) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stays."""

    def named(kind: str, found_spans: Column) -> Column:
        name = F.lit(f"[{kind.upper()}]").alias("name")
        return F.transform(found_spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), name))

    def pieces(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.length(whole) / PIECE).cast("int")), lambda i: F.substring(whole, i * PIECE + 1, F.lit(PIECE)))

    def filled(cut: Column) -> Column:
        def replace(at: Column, s: Column) -> tuple[Column, Column]:
            # Only the pieces around the gap are read, not the text from its start.
            first = F.floor(at / PIECE).cast("int")
            near = F.array_join(F.slice(cut, first + 1, F.floor(s["start"] / PIECE).cast("int") - first + 1), "")
            gap = F.substring(near, at - first * PIECE + 1, s["start"] - at)
            fits = s["start"] >= at
            return F.when(fits, s["end"]).otherwise(at), F.when(fits, F.array(gap, s["name"])).otherwise(F.array().cast("array<string>"))

        return F.array_join(walked(ordered, F.lit(0), "array<string>", replace), "")

    # The end of the text closes the last gap.
    end = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("").alias("name"))
    ordered = F.concat(F.array_sort(F.concat(*[named(k, s) for k, s in spans.items()])), F.array(end))
    return bound(pieces(text), filled)


def span_digest(spans: dict[str, Column]) -> Column:
    """kind:start:end of all spans, by kind as given, then by start, joined with commas."""

    def written(kind: str, found_spans: Column) -> Column:
        return F.transform(found_spans, lambda x: F.concat_ws(":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string")))

    return F.array_join(F.concat(*[written(k, s) for k, s in spans.items()]), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and every personal detail in ``text`` replaced by its kind.

    A null text stays null, an empty one empty, and repeated rows stay repeated.
    """
    found_in = personal_data(set_aside(docs, ["doc_id", "text"]), carry=("rest",))
    spans = {k: F.col(k) for k in (*KINDS, "context")}
    return bring_back(found_in.withColumn("text", redacted(F.col("text"), spans)), docs.columns, ["doc_id", "text"], {})
