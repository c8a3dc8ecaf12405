"""URL verdicts from path templates that are learned from labelled pages.

Every host has a tree of path templates. Numbers in a path become the wildcard ``*`` at once. Then,
level by level, a segment keeps its name only if its pages are bad clearly more or less often
than those of its siblings; names without such a difference merge into the wildcard ``+``, so
numbered and named pages stay apart. The tree grows until no branch could split any more. A
template is rejected if the smoothed share of bad pages among its labelled ones is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLEAR = 2.6  # standard errors that set a branch apart from its siblings
PRIOR_PAGES = 10.0  # weight of the overall share of bad pages in each template's own
MOST_BAD = 0.5

#: Host and path beginnings with their verdict; the longest that fits wins.
Rule = tuple[str, str, str]


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path``, both empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)})


def rule_for(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null without one."""
    order = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = lambda host, path: ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path))
    made = [F.when(fits(host, path), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))) for host, path, verdict in order]
    return F.coalesce(*made, F.lit(None).cast("struct<rule:string,verdict:string>"))


def path_templates(paths: DataFrame) -> DataFrame:
    """Columns ``host``, ``path``, ``template``, ``labelled``, ``bad`` for distinct host and path.

    ``paths`` has one row per host and path with the number of ``labelled`` and ``bad`` pages. Where
    all branches of a level have too few labelled pages to tell any apart, or only good or only bad ones,
    what follows in longer paths is the wildcard ``**``.
    """
    named = F.transform(F.split("path", "/"), lambda x: F.regexp_replace(x, r"[0-9]+|[0-9a-f]{8,}", "*"))
    rows = paths.withColumns({"segments": F.slice(named, 2, 1 << 30), "template": F.lit("")})
    level, splits = 0, True
    while splits and not rows.where(F.size("segments") > level).isEmpty():
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        branches = rows.where("segment is not null").groupBy("host", "template", "segment").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
        parents = branches.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
        # No branch of fewer pages can lie so many standard errors apart.
        parents = parents.where((F.col("all_b") > 0) & (F.col("all_b") < F.col("all_n")) & (F.col("all_n") > CLEAR**2)).checkpoint()
        others, share = F.col("all_n") - F.col("n"), F.col("all_b") / F.col("all_n")
        apart = F.abs(F.col("b") / F.col("n") - (F.col("all_b") - F.col("b")) / others) > CLEAR * F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / others))
        kept = branches.where("n > 0").join(parents, ["host", "template"]).where(others > 0).where(apart).select("host", "template", "segment", F.lit(True).alias("kept"))
        rows = rows.join(kept, ["host", "template", "segment"], "left")
        below = F.when(F.col("kept") | F.col("segment").isin("", "*"), F.col("segment")).otherwise("+")
        rows = rows.withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), below))).drop("segment", "kept").checkpoint()
        level, splits = level + 1, not parents.isEmpty()
    return rows.withColumn("template", F.when(F.size("segments") > level, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("segments")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share``, a row per page.

    ``labels`` has ``page_id`` and ``bad``; a page labelled more than once is bad if any label
    says so, and a null ``bad`` is no label. A rule's verdict wins over the method's. A url without
    host or path is judged by the template of what it has; without labels nothing is rejected.
    """
    pages = with_parts(pages.select("page_id", "url"))
    known = labels.where("bad is not null").groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    marked = pages.join(known, "page_id", "left")
    paths = marked.groupBy("host", "path").agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).checkpoint()
    overall = paths.agg(F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    templates = path_templates(paths)
    shares = templates.groupBy("host", "template").agg(((F.sum("bad") + PRIOR_PAGES * overall) / (F.sum("labelled") + PRIOR_PAGES)).alias("bad_share"))
    verdicts = templates.select("host", "path", "template").join(shares, ["host", "template"])
    by_rule = rule_for(rules)
    return pages.join(verdicts, ["host", "path"]).select(
        "page_id", "host", "path", by_rule["rule"].alias("rule"),
        F.coalesce(by_rule["verdict"], F.when(F.col("bad_share") > MOST_BAD, "block").otherwise("allow")).alias("verdict"),
        "template", "bad_share",
    )


RULES: list[Rule] = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's url; pages share their numbers with the labelled documents."""
    pages, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("pages", "labels"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return judge_urls(pages, labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")), RULES)
