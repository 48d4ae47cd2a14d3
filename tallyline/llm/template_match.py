"""Benchmark questions in documents, also with other numbers, names or units.

Numbers, units and names become typed placeholders, which turns a question into a
template. Documents and questions meet on hashes of windows, both of the words as they
stand and of the template. Windows found word for word count as they are. Where only the
template agrees, the values must replace each other consistently: a question asked anew
puts one value wherever another stood, while unrelated text that only fits the template
does not. Each window is compared where it was found, so inserted words shift nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.shared import Scratch, rows_with, rows_without

UNITS = ("km|m|cm|mm|miles?|feet|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|l|ml|lit(?:er|re)s?|gallons?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?")
SLOT = "<(number|unit|name)>"
MARKS = ".,;:!?\"'()[]{}"
# Benchmark windows sent to every task at once: about 50 MB in memory.
BLOCK_WINDOWS = 1_000_000


def raw_words(text: Column) -> Column:
    """The words in lower case without marks, as many as ``template_words`` gives."""
    return F.split(F.lower(F.trim(F.regexp_replace(F.translate(text, MARKS, ""), r"\s+", " "))), " ")


def template_words(text: Column) -> Column:
    """The words of a text with numbers, units after numbers and names (capitals inside
    a sentence) replaced by ``<number>``, ``<unit>`` and ``<name>``; the rest in lower case."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}]*", "<name>")
    counted = F.regexp_replace(named, r"(?<![\p{L}\p{N}])[0-9]+(?:[.,:/][0-9]+)*", "<number>")
    measured = F.regexp_replace(counted, rf"(<number>\s?)(?:{UNITS})\b", "$1<unit>")
    return F.split(F.lower(F.trim(F.regexp_replace(F.translate(measured, MARKS, ""), r"\s+", " "))), " ")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(size: int) -> Column:
    """For each run of ``size`` words, in order, the hashes of its template and of its
    words in the columns ``h`` and ``r``; they are equal without placeholders."""
    run = lambda hashes, i: F.xxhash64(F.lit(size), *[F.get(hashes, i + k) for k in range(size)])
    return F.when(F.size("h") >= size, F.transform(
        F.sequence(F.lit(0), F.size("h") - size),
        lambda i: F.struct(run(F.col("h"), i).alias("template"), run(F.col("r"), i).alias("verbatim"))))


def _consistent(slots: Column, conflicts: Column) -> Column:
    """Whether values that an item repeats are replaced by one value each, but for a share
    of ``conflicts`` among their places. Two values may well be replaced by the same."""
    def places(value: Column) -> Column:
        theirs = F.transform(F.filter(slots, lambda s: s["ours"] == value), lambda s: s["theirs"])
        most = F.array_max(F.transform(F.array_distinct(theirs), lambda t: F.size(F.filter(theirs, lambda u: u == t))))
        return F.struct(F.size(theirs).alias("n"), most.alias("most"))

    repeated = F.filter(F.transform(F.array_distinct(F.transform(slots, lambda s: s["ours"])), places), lambda v: v["n"] > 1)
    over = lambda value: F.aggregate(repeated, F.lit(0.0), lambda total, v: total + value(v))
    return over(lambda v: v["n"] - v["most"]) <= conflicts * over(lambda v: v["n"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5,
                   conflicts: float = 0.25) -> DataFrame:
    """The benchmark items that documents contain.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)``; other columns are ignored.
    Returns one row per document and item found: ``doc_id``, ``item_id``, ``coverage``
    (share of the item's windows in the document, at least ``share``), ``n_slots`` and
    ``n_changed`` (placeholders in these windows, and those whose value differs). Of the
    places of values that an item repeats, a share of ``conflicts`` may be replaced
    inconsistently. Items with fewer words than ``window`` are one window of their own
    length. Null and empty texts, and rows without an id, contain nothing and are
    contained in nothing. Rows that repeat an id count as one document or item.
    """
    scratch = Scratch(docs.sparkSession)
    hashed = (_hashes(template_words(F.col("text"))).alias("h"), _hashes(raw_words(F.col("text"))).alias("r"))
    some = F.trim(F.coalesce("text", F.lit(""))) != ""
    items = (benchmark.where(F.col("item_id").isNotNull() & some)
             .select("item_id", template_words(F.col("text")).alias("words"), *hashed)
             .withColumn("size", F.least(F.lit(window), F.size("h"))))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    if not sizes:
        sizes = [window]
    by_size = F.coalesce(*[F.when(F.col("size") == s, _windows(s)) for s in sizes])
    # A run of placeholders would fit any table of numbers: half of a template window must be words.
    plain = F.size(F.filter(F.slice("words", F.col("at") + 1, F.col("size")), lambda w: ~w.rlike(SLOT)))
    runs = (items.select("item_id", "words", "size", F.posexplode(by_size).alias("at", "run"))
            .select("item_id", "at", F.col("run.verbatim").alias("verbatim"),
                    F.when(2 * plain >= F.col("size"), F.col("run.template")).alias("template")))
    asked = scratch.table(
        runs.select("*", F.col("verbatim").alias("window"), F.lit(True).alias("same"))
        .unionByName(runs.where("template <> verbatim")
                     .select("*", F.col("template").alias("window"), F.lit(False).alias("same"))), "asked")
    totals = asked.groupBy("item_id").agg(F.countDistinct("verbatim").alias("n_verbatim"),
                                          F.countDistinct("template").alias("n_template"))
    blocks = -(-asked.count() // BLOCK_WINDOWS) or 1

    texts = docs.where(F.col("doc_id").isNotNull() & some)
    parts = texts.select("doc_id", *hashed)
    said = None
    for size in sizes:
        both = F.when(F.col("run.template") == F.col("run.verbatim"), F.array("run.template")).otherwise(
            F.array("run.template", "run.verbatim"))
        found = (parts.select("doc_id", F.posexplode(_windows(size)).alias("place", "run"))
                 .select("doc_id", "place", F.explode(both).alias("window")))
        said = found if said is None else said.unionByName(found)
    hits = None
    for block in range(blocks):
        some_asked = asked.where(F.pmod("window", F.lit(blocks)) == block)
        found = (said.join(F.broadcast(some_asked), "window")
                 .select("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift"),
                         F.struct("at", "verbatim", "template", "same").alias("run")))
        hits = found if hits is None else hits.unionByName(found)

    # Windows with one shift stand to each other as in the item.
    lines = hits.groupBy("doc_id", "item_id", "shift").agg(F.collect_set("run").alias("runs"))
    distinct = lambda runs, column: F.size(F.array_distinct(F.filter(
        F.transform(runs, lambda r: r[column]), lambda w: w.isNotNull())))
    coverage = lambda runs: F.greatest(
        distinct(F.filter(runs, lambda r: r["same"]), "verbatim") / F.col("n_verbatim"),
        F.when(F.col("n_template") > 0, distinct(runs, "template") / F.col("n_template")))
    pairs = scratch.table(
        lines.groupBy("doc_id", "item_id").agg(F.collect_list(F.struct("shift", "runs")).alias("lines"))
        .join(totals, "item_id").where(coverage(F.flatten("lines.runs")) >= share), "pairs")

    spoken = (rows_with(texts, scratch.table(pairs.select("doc_id").distinct(), "hit"), "doc_id")
              .select("doc_id", raw_words(F.col("text")).alias("theirs")))
    questions = benchmark.select("item_id", raw_words(F.col("text")).alias("ours"),
                                 template_words(F.col("text")).alias("kinds"))
    length = F.least(F.lit(window), F.size("kinds"))

    def slots(runs: Column, shift: Column) -> Column:
        places = F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["at"], r["at"] + length - 1))))
        return F.transform(F.filter(places, lambda p: F.get("kinds", p).rlike(SLOT)), lambda p: F.struct(
            p.alias("at"), F.get("ours", p).alias("ours"), F.get("theirs", p + shift).alias("theirs")))

    def accepted(line: Column) -> Column:
        verbatim = F.transform(F.filter(line["runs"], lambda r: r["same"]), lambda r: r["at"])
        changed = F.filter(line["runs"], lambda r: ~F.array_contains(verbatim, r["at"]))
        fits = _consistent(slots(changed, line["shift"]), F.lit(conflicts))
        return F.struct(line["shift"].alias("shift"), F.filter(line["runs"], lambda r: r["same"] | fits).alias("runs"))

    places = lambda which: F.size(F.array_distinct(F.transform(which, lambda s: s["at"])))
    return (pairs.join(spoken, "doc_id").join(questions, "item_id")
            .withColumn("lines", F.transform("lines", accepted))
            .withColumn("coverage", coverage(F.flatten("lines.runs"))).where(F.col("coverage") >= share)
            .withColumn("slots", F.flatten(F.transform("lines", lambda line: slots(line["runs"], line["shift"]))))
            .withColumn("n_slots", places(F.col("slots")))
            .withColumn("n_changed", F.col("n_slots") - places(F.filter("slots", lambda s: s["ours"] == s["theirs"])))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "n_slots", "n_changed")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that contain no benchmark item."""
    found = find_benchmark(docs, benchmark).select("doc_id").distinct()
    return rows_without(docs, Scratch(docs.sparkSession).table(found, "found"), "doc_id")
