"""Map service name variants to canonical names using fuzzy matching."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.numeric import all_not_null, sum_or_zero
from logtally.scale.components import connected_components
from logtally.scale.joins import LookupTable
from logtally.schema import COST, SERVICE
from logtally.sources.scratch import materialize


def map_canonical_service_names(logs: DataFrame) -> DataFrame:
    """Map each service name to the most frequent spelling in its group and sum the group's spend.

    Names match if their Levenshtein distance is at most 1 after trimming, lowercasing and Unicode
    normalization. Groups are the connected components of these matches.
    """
    names = materialize(
        logs.where(all_not_null(SERVICE))
        .groupBy(SERVICE)
        .agg(F.count("*").alias("requests"), sum_or_zero(COST).alias("cost"))
        .withColumn("form", _normalize_nfc(F.lower(F.trim(SERVICE))))
        .withColumn("node", _hash_text(F.col("form")))
    )
    components = connected_components(
        _build_one_edit_edges(names.select("node", "form").distinct())
    )
    group_id = F.coalesce("component", "node")
    names_with_group = names.join(components, "node", "left").withColumn(
        "group", group_id
    )
    group_summary = names_with_group.groupBy("group").agg(
        F.min_by(SERVICE, F.struct(-F.col("requests"), SERVICE)).alias(
            "canonical_name"
        ),
        F.count("*").alias("spellings"),
        F.sum("cost").alias("group_cost_usd"),
    )
    name_mapping = LookupTable(group_summary, ["group"]).join(names_with_group)
    return name_mapping.select(
        SERVICE, "requests", "canonical_name", "spellings", "group_cost_usd"
    )


def _build_one_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without pairwise comparisons.

    Each name generates templates with a wildcard replacing each character or inserted at each
    position. Two names share a template if and only if they are one edit apart, so each name is linked
    to the minimum node of each of its templates. A template matches at most one name per character
    in the alphabet.
    """
    name, position = F.col("form"), F.col("at")
    suffix = F.substr(name, position + 1 + F.col("replaced"))
    template_hash = _hash_text(
        F.concat(position, F.lit(":"), F.left(name, position), suffix)
    )
    return (
        normalized_names.withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length(name)))
        )
        .withColumn("replaced", F.explode(F.lit([0, 1])))
        .select("node", template_hash.alias("template"))
        .select("node", F.min("node").over(Window.partitionBy("template")))
    )


def _hash_text(text: Column) -> Column:
    """Hash text to a fixed-size key so that long names do not increase shuffle size."""
    return F.unhex(F.sha2(text, 256))


def _normalize_nfc(text: Column) -> Column:
    """Apply Unicode NFC normalization with a pandas UDF, since Spark has no built-in for it."""

    @F.pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize_udf(text)
