"""Store categories and the classification of registry lines.

A registry line belongs to a store group when its industry code equals one of
seventeen six-digit food and grocery codes, compared as exact text: no
trimming, and a NULL code never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Store groups of the visit report: group id, category name and the industry
# codes (six-digit, compared as text) that belong to it.
CATEGORY_CODES = [
    (0, "big_box_grocers", ["452210", "452311"]),
    (1, "convenience_stores", ["445120"]),
    (2, "drinking_places", ["722410"]),
    (3, "full_service_restaurants", ["722511"]),
    (4, "limited_service_restaurants", ["722513"]),
    (5, "pharmacies_and_drug_stores", ["446110", "446191"]),
    (6, "snack_and_bakeries", ["311811", "722515"]),
    (7, "specialty_food_stores", ["445210", "445220", "445230", "445291", "445292", "445299"]),
    (8, "supermarkets_except_convenience_stores", ["445110"]),
]

# The float variant of the report names group 6 differently.
SAMPLE_FLOAT_NAMES = {6: "snack_and_retail_bakeries"}

POPULATION_INT = "population_int"
SAMPLE_FLOAT = "sample_float"
PROFILES = (POPULATION_INT, SAMPLE_FLOAT)

CATEGORY_SCHEMA = T.StructType([
    T.StructField("industry_code", T.StringType(), False),
    T.StructField("group_id", T.IntegerType(), False),
    T.StructField("category", T.StringType(), False),
])


def category_names(profile: str = POPULATION_INT) -> list[tuple[int, str]]:
    """``(group_id, category)`` of every group, in group order."""
    renames = SAMPLE_FLOAT_NAMES if profile == SAMPLE_FLOAT else {}
    return [(gid, renames.get(gid, name)) for gid, name, _ in CATEGORY_CODES]


def all_codes() -> list[str]:
    return [code for _, _, codes in CATEGORY_CODES for code in codes]


def category_dimension(spark: SparkSession, profile: str = POPULATION_INT) -> DataFrame:
    """The 17-row code → group → name table, as a literal DataFrame.

    Its size is fixed by the code list, so joins may broadcast it safely.
    """
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    names = dict(category_names(profile))
    rows = [(code, gid, names[gid]) for gid, _, codes in CATEGORY_CODES for code in codes]
    return spark.createDataFrame(rows, CATEGORY_SCHEMA)


def group_names(spark: SparkSession, profile: str = POPULATION_INT) -> DataFrame:
    """The nine ``(group_id, category)`` rows."""
    schema = T.StructType([
        T.StructField("group_id", T.IntegerType(), False),
        T.StructField("category", T.StringType(), False),
    ])
    return spark.createDataFrame(category_names(profile), schema)


def code_to_group(code: Column) -> Column:
    """Group id of an industry code as a Column expression; NULL when none.

    A literal CASE over the fixed code list: no join, stays in codegen.
    """
    expr = None
    for gid, _, codes in CATEGORY_CODES:
        cond = code.isin(codes)
        expr = F.when(cond, F.lit(gid)) if expr is None else expr.when(cond, F.lit(gid))
    return expr.cast("int")


def filter_places_by_code(places: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Registry lines whose ``industry_code`` is one of the codes, exact text."""
    return places.where(F.col("industry_code").isin(codes or all_codes()))


def classify_places(places: DataFrame) -> DataFrame:
    """Every matching registry line with its ``group_id`` (repeated ids kept)."""
    return (filter_places_by_code(places)
            .select("place_id", "record_no",
                    code_to_group(F.col("industry_code")).alias("group_id")))


def place_group_lookup(classified: DataFrame) -> DataFrame:
    """One group per place id: that of its matching line with the largest record_no."""
    return (classified.groupBy("place_id")
            .agg(F.max_by("group_id", "record_no").alias("group_id")))


def group_sizes(classified: DataFrame) -> DataFrame:
    """Matching lines per group, a repeated id counting once per line.

    This is the population P(g) the report pads with zeros up to.
    """
    return classified.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))


def registry_summary(classified: DataFrame) -> tuple[DataFrame, int]:
    """Group sizes as a literal table, and a size bound for the place lookup.

    One aggregate over the matching lines gives, per group, the line count
    (the padding population) and the characters of their place ids.  The
    result has at most one row per group, so it is collected and the sizes
    travel as a nine-row literal table; the lookup has no more rows or key
    characters than the matching lines, so their totals bound its broadcast
    size.
    """
    from footfall.operators.joins import bytes_for

    rows = (classified.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("group_size"),
                 F.coalesce(F.sum(F.length("place_id")), F.lit(0)).alias("chars"))
            .collect())
    schema = T.StructType([T.StructField("group_id", T.IntegerType(), False),
                           T.StructField("group_size", T.LongType(), False)])
    sizes = classified.sparkSession.createDataFrame(
        [(int(r.group_id), int(r.group_size)) for r in rows], schema)
    bound = bytes_for(sum(int(r.group_size) for r in rows), sum(int(r.chars) for r in rows))
    return sizes, bound


def group_members(classified: DataFrame, prefix_chars: int = 2) -> DataFrame:
    """Sorted place ids of each group's matching lines, repeats kept, and their count.

    The ids are first sorted within buckets of equal leading characters, in
    parallel; the buckets are then concatenated in bucket order, which is the
    full sort order because ids compare by code point.  Only the final
    concatenation sees a whole group, whose list is the result itself.
    """
    bucket = F.substring("place_id", 1, prefix_chars)
    parts = (classified.groupBy("group_id", bucket.alias("bucket"))
             .agg(F.sort_array(F.collect_list("place_id")).alias("part")))
    members = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "part"))),
                                    lambda p: p["part"]))
    return (parts.groupBy("group_id").agg(members.alias("members"))
            .select("group_id", "members", F.size("members").cast("bigint").alias("group_size")))
