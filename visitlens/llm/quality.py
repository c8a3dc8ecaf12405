"""Quality rules for web text: repetition within a text, and lines that a host repeats.

A line that many documents of one host share is page furniture, not text. Lines are
compared by hashes of their normalised form. Each line counts once in a document, and
near copies form one class that counts once: the copies of a good page don't make its
lines furniture. A document that consists of furniture for the most part is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.components import connected_components

SPACE = r"[\x20\x09-\x0D]+"
GISTS = 64  # hashes that stand for a text when copies are told from other texts
KEYS = 14  # runs of three gists by which near copies find each other
ALIKE = 0.7  # part of their gists that near copies share
WORKING = ["words", "raw", "runs", "at", "lines", "gists", "line_chars"]  # columns that hold steps between
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_of(text: Column | str) -> Column:
    """The words of a text as an array: runs of anything but ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def line_key(line: Column) -> Column:
    """Hash of the row's ``source`` and a line's normalised form."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"[^\p{L}0]+", " ")
    return F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), F.trim(plain))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose keys are in ``removed``; the others keep their order."""
    # Blank lines have the key of lines without letters and digits, but are no lines of text.
    stays = lambda x: ~x.rlike(r"[^\x20\x09-\x0D]") | ~F.array_contains(removed, line_key(x))
    return F.when(F.size(removed) == 0, text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each whole text and its ``lines``, without the text itself.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``lines`` (hash of host and normalised line, and characters) and ``gists``, the least hashes of
    the text's three-word windows. Near copies share most of their gists. A null text counts
    as an empty one. Columns of ``docs`` named like a measure or in ``WORKING`` are left out.
    """
    docs = docs.drop(*MEASURES, *WORKING)
    rows = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("words", words_of(F.col("text")))
    raw = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    window = lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i"))
    rows = rows.select(
        *docs.drop("text").columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        raw.alias("raw"),
        F.sort_array(F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0)))).alias("runs"),
    )
    same = lambda x, i: F.coalesce(x["h"] == F.get("runs", i)["h"], F.lit(False))
    again = F.filter("runs", lambda x, i: same(x, i - 1) | same(x, i + 1))
    line = lambda x: F.struct(line_key(x).alias("line"), F.length(x).cast("long").alias("chars"))
    rows = rows.withColumns({
        "n_dup_lines": (F.size("raw") - F.size(F.array_distinct("raw"))).cast("long"),
        "lines": F.transform("raw", line),
        "gists": F.array_distinct(F.slice("runs", 1, GISTS)["h"]),
        "at": F.sort_array(F.transform(again, lambda x: x["i"])),
    }).drop("raw", "runs")
    # A window covers three words, or fewer where the next repeated one begins earlier.
    covers = F.transform("at", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - x, F.lit(3))))
    return rows.withColumn("n_repeat_words", F.aggregate(covers, F.lit(0), lambda a, b: a + b).cast("long")).drop("at")


def copy_classes(texts: DataFrame) -> DataFrame:
    """``row_id`` and ``copy_class`` of each row of ``texts``, by its ``gists``.

    Texts with the same run of three gists are compared with the first of them. Chains of near
    copies are one class. No text meets all others of its class.
    """
    texts = texts.select("row_id", "gists", F.xxhash64("gists").alias("node")).checkpoint()
    kinds = texts.select("node", "gists").dropDuplicates(["node"]).checkpoint()
    runs = F.transform(F.sequence(F.lit(0), F.lit(KEYS - 1)), lambda i: F.xxhash64(F.get("gists", i), F.get("gists", i + 1), F.get("gists", i + 2)))
    keys = kinds.select("node", F.explode(F.array_distinct(runs)).alias("run"))
    firsts = keys.groupBy("run").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    pairs = keys.join(firsts, "run").where("node <> first").select("node", "first").distinct()
    pairs = pairs.join(kinds, "node").join(kinds.select(F.col("node").alias("first"), F.col("gists").alias("others")), "first")
    least = F.slice(F.array_sort(F.array_union("gists", "others")), 1, GISTS)
    near = F.size(F.array_intersect(least, F.array_intersect("gists", "others"))) >= ALIKE * F.size(least)
    groups = connected_components(pairs.where(near).select("node", "first"), "node", "first")
    return texts.join(groups, "node", "left").select("row_id", F.coalesce("component", "node").alias("copy_class"))


def judge(docs: DataFrame, max_texts: int = 20, min_left: float = 0.3) -> DataFrame:
    """Rows of ``docs`` without their text, with their measures, ``removed``, ``base_failed`` and ``kept``.

    A text fails at once with fewer than 50 words, or if over half of its words lie in
    three-word windows that repeat. Otherwise lines go that over ``max_texts`` different texts
    of the same ``source`` have, and the document fails if less than ``min_left`` of its
    characters stay. ``chars_removed`` says how many went, and ``removed`` has the keys of the
    lines, by which ``without_lines`` gives the text that is left. A null source is a host of its own.
    Rows that repeat are judged alike; ``row_id`` tells them apart.
    """
    rows = text_measures(docs.drop("chars_removed", "removed", "base_failed", "kept")).withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    often = rows.select(F.explode(F.array_distinct("lines.line")).alias("line")).groupBy("line").agg(F.count("*").alias("documents"))
    lines = rows.select("row_id", F.explode("lines").alias("x")).select("row_id", "x.line", "x.chars")
    # Only texts with lines that are common enough are put into classes.
    common = lines.join(often.where(F.col("documents") > max_texts), "line").groupBy("row_id", "line").agg(F.sum("chars").alias("chars")).checkpoint()
    copies = copy_classes(rows.join(common.select("row_id").distinct(), "row_id", "left_semi"))
    furniture = common.join(copies, "row_id").select("line", "copy_class").distinct().groupBy("line").agg(F.count("*").alias("texts")).where(F.col("texts") > max_texts).select("line")
    removed = common.join(furniture, "line").groupBy("row_id").agg(F.sum("chars").alias("chars_removed"), F.sort_array(F.collect_set("line")).alias("removed"))
    total = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda a, b: a + b)
    rows = rows.withColumn("line_chars", total).drop("lines", "gists")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.join(removed, "row_id", "left").withColumns({
        "chars_removed": F.coalesce("chars_removed", F.lit(0)),
        "removed": F.coalesce("removed", F.array().cast("array<bigint>")),
        "base_failed": failed,
        "kept": ~failed & (F.col("line_chars") - F.coalesce("chars_removed", F.lit(0)) >= min_left * F.col("line_chars")),
    }).drop("line_chars")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_removed")
