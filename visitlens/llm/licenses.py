"""Licences of texts by canonical digest: the whole text must be that of a known licence.

Case, punctuation, white space, copyright lines and spellings that mean the same don't count.
A notice such as "Released under the MIT License." stands on a line of its own, so each line is
looked up as a text too. Digests join by hash; no text is compared with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in licence texts: found, replaced by.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "noncommercial": "non commercial",
    "acknowledgement": "acknowledgment", "favour": "favor", "honour": "honor", "organisation": "organization",
    "per cent": "percent", "whilst": "while", "copyright owner": "copyright holder",
}

# Texts of short licences and their usual notices, by SPDX identifier.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
]


def canonical(text: Column) -> Column:
    """A text without what doesn't count: lower case, words single-spaced, one spelling for each."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^\W*(copyright\b|\(c\)|©)[^\n]*$", " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licences that come with the library."""
    return spark.createDataFrame(KNOWN, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``license`` and ``notices``.

    ``license`` names the known licence whose text the whole text is, else null; ``notices`` lists
    the licences that single lines state, sorted. A null or wordless text has neither. If two
    licences share a canonical text, the first by name counts. Columns with these names are replaced.
    """
    known = known.select(digest(F.col("text")).alias("digest"), "license").where(F.col("digest") != F.sha2(F.lit(""), 256))
    known = known.groupBy("digest").agg(F.min("license").alias("found"))
    rows = docs.drop("license", "notices").withColumn("text_key", F.xxhash64("text"))
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    whole = texts.select("text_key", digest(F.col("text")).alias("digest"), F.lit(True).alias("whole"))
    lines = texts.select("text_key", F.explode(F.split("text", "\n")).alias("line")).select("text_key", digest(F.col("line")).alias("digest"), F.lit(False).alias("whole"))
    hits = whole.union(lines).join(known, "digest").groupBy("text_key").agg(
        F.min(F.when(F.col("whole"), F.col("found"))).alias("license"), F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("found")))).alias("notices")
    )
    return rows.drop("text").join(hits, "text_key", "left").withColumn("notices", F.coalesce("notices", F.array().cast("array<string>"))).drop("text_key")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence and licence notices of every document."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), known_licenses(spark))
