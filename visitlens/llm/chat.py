"""Conversations as training samples of limited size, with a mask for the loss.

Running sums of turn sizes cut a conversation into spans of whole turns. What the budget leaves
beside the history and the system turn divides the running sum into stretches: the turns within
one stretch form a span, and a turn that crosses into the next one is a span of its own. So every
sample fits the budget, but for a turn that is larger itself, and no span depends on how an
earlier one was cut.

Each sample repeats the system turn and the last turns before its span, as far as the history
allows. The loss covers assistant texts of the span alone, so each one counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, BREAK, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that common chat templates and tokenizers treat as control tokens.
CONTROL = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
CHUNK = 256  # turns whose running sum one task forms at a time


def escape(text: Column) -> Column:
    """Text without control strings: a backslash breaks each, and backslashes double."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _placed(turns: DataFrame) -> DataFrame:
    """``turns`` with ``begin`` and ``end``, running sums of their sizes, by conversation.

    Sums of chunks come first, so no task needs a whole long conversation.
    """
    chunk = F.floor(F.coalesce("turn", F.lit(0)) / CHUNK)
    turns = turns.withColumn("chunk", chunk)
    chunks = turns.groupBy("conv_id", "chunk").agg(F.sum("size").alias("chunk_size"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("before", F.coalesce(F.sum("chunk_size").over(earlier), F.lit(0))).drop("chunk_size")
    within = Window.partitionBy("conv_id", "chunk").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    same = turns["conv_id"].eqNullSafe(chunks["conv_id"]) & (turns["chunk"] == chunks["chunk"])
    turns = turns.withColumn("end", F.sum("size").over(within)).join(chunks, same).drop(chunks["conv_id"], chunks["chunk"])
    return turns.withColumn("end", F.col("end") + F.col("before")).withColumn("begin", F.col("end") - F.col("size")).drop("chunk", "before")


def format_conversations(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Samples with ``conv_id``, ``sample``, ``formatted``, ``loss`` and ``repeated``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Sizes count words
    and one more for each turn. ``formatted`` is the sample's text, ``loss`` the places in it that the
    loss covers (code points from 0, ends exclusive) and ``repeated`` the number of leading turns that
    are the system turn or history. ``history`` may not exceed ``budget``. Turns are in order of ``turn``,
    then role and text; rows that repeat are turns of their own. Null role or text counts as empty, and a
    null turn comes first; turns without a ``conv_id`` form one conversation. Only a system turn at the very
    beginning is kept in every sample. At least a quarter of the budget is left for new turns, so a sample is
    larger than the budget only if one turn, or the system turn with the history, takes more than the rest.
    """
    if not 0 <= history <= budget:
        raise ValueError("history must be between 0 and budget")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("size", F.size(F.split(F.trim("text"), r"\s+")).cast("long") + 1)
    turns = _placed(turns)
    always = turns.where("begin = 0 and role = 'system'").groupBy(F.col("conv_id").alias("of")).agg(F.max("size").alias("always"))
    turns = turns.join(always, turns["conv_id"].eqNullSafe(always["of"]), "left").drop("of")
    # The first span holds the system turn itself, so the running sum starts behind it.
    room = F.greatest(F.lit(budget - history) - F.coalesce("always", F.lit(0)), F.lit(max(1, budget // 4)))
    since = F.greatest(F.col("begin") - F.coalesce("always", F.lit(0)), F.lit(0))
    turns = turns.withColumn("room", room).withColumn("stretch", F.floor(since / F.col("room")))
    turns = turns.withColumn("reach", 2 * F.floor((since + history) / F.col("room")) + 1)
    last = F.greatest(F.col("end") - F.coalesce("always", F.lit(0)) - 1, F.lit(0))
    crosses = F.floor(last / F.col("room")) > F.col("stretch")
    turns = turns.withColumn("sample", 2 * F.col("stretch") + crosses.cast("int")).checkpoint()
    samples = turns.groupBy("conv_id", "sample").agg(F.min("begin").alias("from"))
    to = samples.select(F.col("conv_id").alias("of"), F.col("sample").alias("into"), "from")
    system = turns.where("begin = 0 and role = 'system'")
    kept = system.join(to, system["conv_id"].eqNullSafe(to["of"]) & (to["into"] > system["sample"])).drop("sample", "of", "from").withColumnRenamed("into", "sample")
    # A turn is history only for later samples that begin within reach of it.
    late = turns.where("not (begin = 0 and role = 'system') and reach > sample").withColumn("next", F.explode(F.expr("sequence(sample + 1, reach)")))
    late = late.join(to, late["conv_id"].eqNullSafe(to["of"]) & (late["next"] == to["into"])).where(F.col("from") - F.col("begin") <= history)
    late = late.drop("sample", "next", "of", "from").withColumnRenamed("into", "sample")
    order = ["conv_id", "sample", "begin", "turn", "role", "text"]
    rows = turns.select(*order, F.lit(0).alias("again")).union(kept.select(*order, F.lit(1))).union(late.select(*order, F.lit(1)))
    head = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit(BREAK))
    body = escape(F.col("text"))
    rows = rows.select("conv_id", "sample", F.struct("begin", "turn", "role", "text", "again", head.alias("head"), body.alias("body")).alias("t"))
    made = rows.groupBy("conv_id", "sample").agg(F.sort_array(F.collect_list("t")).alias("t"))
    mark = lambda x, t: F.struct(
        (x["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
        F.when((t["again"] == 0) & (t["role"] == "assistant"), F.concat(x["loss"], F.array(F.struct((x["at"] + F.length(t["head"])).alias("start"), (x["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"))))).otherwise(x["loss"]).alias("loss"),
    )
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return made.select(
        "conv_id", "sample",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("t", first, mark, lambda x: x["loss"]).alias("loss"),
        F.size(F.filter("t", lambda t: t["again"] == 1)).alias("repeated"),
    )


def read_turns(samples: DataFrame) -> DataFrame:
    """``samples`` with ``turns`` (role and text) and ``learned`` (texts under the mask), read from ``formatted``."""
    parts = F.slice(F.split("formatted", r"<\|end\|>"), F.lit(1), F.size(F.split("formatted", r"<\|end\|>")) - 1)
    role = lambda x: unescape(F.substring(F.substring_index(x, BREAK, 1), len(BEGIN) + 1, 2**31 - 1))
    text = lambda x: unescape(F.substring_index(x, BREAK, -1))
    return samples.withColumns({
        "turns": F.transform(parts, lambda x: F.struct(role(x).alias("role"), text(x).alias("text"))),
        "learned": F.transform("loss", lambda x: unescape(F.substring("formatted", x["start"] + 1, x["end"] - x["start"]))),
    })


def conversation_digests(samples: DataFrame) -> DataFrame:
    """Each conversation read back from its samples, as digests of its turns and of what the loss covers."""
    rows = read_turns(samples)
    fresh = F.slice("turns", F.col("repeated") + 1, F.greatest(F.size("turns"), F.lit(1)))
    rows = rows.select("conv_id", F.struct(
        "sample", F.size(fresh).alias("n"), F.length("formatted").alias("chars"),
        F.array_join(F.transform(fresh, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join("learned", "").alias("learned"),
    ).alias("s"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("s")).alias("s"))
    total = lambda column: F.aggregate(F.col(f"s.{column}"), F.lit(0).cast("long"), lambda a, b: a + b)
    learned = F.array_join("s.learned", "")
    return whole.select(
        "conv_id", total("n").alias("n_turns"), F.sha2(F.array_join("s.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), total("chars").alias("formatted_chars"),
    )
