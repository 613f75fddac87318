"""Boilerplate lines, told by how many distinct sites they appear on.

A cookie notice or a licence footer repeats across sites; a site's own slogan
does not.  Every line hash gets a HyperLogLog sketch of its sites, and sketches
merge by aggregation, so a line on a third of all pages is still one row.  Only
lines whose estimate lies near the threshold are counted exactly.  The lines
found are then cut from every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.store import documents, stored

SITES = 8
# log2 of the sketch's registers: an estimate is off by 1.6 % in the mean.
REGISTERS = 12
NEAR = 0.08


def line_key(line: Column) -> Column:
    """The hash of a line without the blanks around it; null for one without a letter or digit."""
    return F.when(line.rlike(r"[\p{L}\p{N}]"), F.xxhash64(F.trim(line)))


def boilerplate_lines(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """The hashes (column ``line``) of lines found on at least ``sites`` distinct sites.

    Documents without a source count as no site.
    """
    found = (docs.where("source is not null and text is not null")
             .select(F.xxhash64(F.col("source").cast("string")).alias("site"),
                     F.explode(F.split(F.col("text").cast("string"), "\n")).alias("text"))
             .select("site", line_key(F.col("text")).alias("line")).where("line is not null"))
    # A line seen on one site only, the usual case, needs no sketch.
    repeated = stored(found.groupBy("line").agg(F.min("site").alias("low"), F.max("site").alias("high"))
                      .where("low < high").select("line"), "repeated-lines")
    shared = found.join(repeated, "line", "left_semi")
    spread = stored(shared.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", REGISTERS)).alias("sites"))
                    .where(F.col("sites") >= (1 - NEAR) * sites - 1), "line-spread")
    sure = F.col("sites") > (1 + NEAR) * sites + 1
    exact = (shared.join(spread.where(~sure).select("line"), "line", "left_semi")
             .groupBy("line").agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= sites))
    return stored(spread.where(sure).select("line").union(exact.select("line")), "boilerplate")


def remove_boilerplate(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """Every document without its boilerplate lines.

    Columns: doc_id, text, removed_lines.  Lines are compared without the
    blanks around them; one without a letter or digit, such as a rule or an
    empty line, always stays.  A null text stays null.
    Repeated rows are cleaned alike; other columns of ``docs`` are ignored.
    """
    boilerplate = boilerplate_lines(docs, sites)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Equal texts lose equal lines, so the lines to cut are found by text and not
    # by id; only texts with a boilerplate line travel.
    key = F.xxhash64("text")
    hit = (rows.where("text is not null").select(key.alias("text_key"), F.explode(F.split("text", "\n")).alias("line"))
           .select("text_key", line_key(F.col("line")).alias("line")).join(boilerplate, "line")
           .groupBy("text_key").agg(F.collect_set("line").alias("cut")))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("cut", line_key(line)), F.lit(False)))
    touched = F.col("cut").isNotNull()
    # The list of texts grows with the corpus, so it is not for broadcasting.
    cuts = stored(hit, "lines-to-cut").hint("merge")
    return rows.withColumn("text_key", key).join(cuts, "text_key", "left").select(
        "doc_id", F.when(touched, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        F.when(touched, F.size(lines) - F.size(kept)).otherwise(0).alias("removed_lines"))


def corpus_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole corpus without lines that many sites share."""
    return remove_boilerplate(documents(spark, sf_dir))
