"""Batches of member profile changes: stack lists and addresses.

Changes arrive as a DataFrame (one row per requested change) and are applied
in one job; the member table is rewritten as a new version with the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.regions import region_lower, region_upper
from hirelake.operators.merge import write_table


def apply_stack_changes(members: DataFrame, changes: DataFrame, tag_terms: DataFrame) -> DataFrame:
    """members' stack lists after ``changes(user_id, stack_id, op)``, op in add | remove.

    Added ids must be dictionary stacks; removes win over adds of the same
    (user, stack) in one batch.  One row per member, ids distinct ascending.
    """
    stacks = tag_terms.filter(F.col("kind") == "stack").select(F.col("term_code").alias("stack_id"))
    current = members.select("user_id", F.explode("stack_ids").alias("stack_id")).filter(
        F.col("stack_id").isNotNull())
    adds = (changes.filter(F.col("op") == "add").select("user_id", "stack_id")
            .join(stacks, "stack_id", "left_semi")
            .join(members.select("user_id"), "user_id", "left_semi"))
    removes = changes.filter(F.col("op") == "remove").select("user_id", "stack_id")
    kept = (current.unionByName(adds).join(removes, ["user_id", "stack_id"], "left_anti")
            .groupBy("user_id").agg(F.sort_array(F.collect_set("stack_id")).alias("stack_ids")))
    return (members.select("user_id").join(kept, "user_id", "left")
            .select("user_id", F.coalesce("stack_ids", F.array().cast("array<bigint>")).alias("stack_ids")))


def apply_address_changes(members: DataFrame, changes: DataFrame,
                          geo_places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes(user_id, address)``; returns (result, rejects).

    Each address is looked up exactly in the geocoder table and mapped to the
    canonical regions; coordinates are copied.  ``result`` has one row per
    member (changed or not, ``rejected`` false) plus one ``rejected`` row per
    unknown member id.  ``rejects`` lists every change that was not applied:
    unknown members and addresses the geocoder cannot place.  When a member
    has several changes in one batch, the greatest address text wins.
    """
    places = geo_places.select(
        "address", region_upper(F.col("address_name")).alias("n_upper"),
        region_lower(F.col("address_name")).alias("n_lower"),
        F.col("longitude").alias("n_lon"), F.col("latitude").alias("n_lat"),
        F.lit(True).alias("found"))
    looked = (changes.select("user_id", "address")
              .join(places, "address", "left")
              .join(members.select("user_id").withColumn("known", F.lit(True)), "user_id", "left")
              .withColumn("known", F.coalesce("known", F.lit(False)))
              .withColumn("found", F.coalesce("found", F.lit(False))))
    applied = (looked.filter(F.col("known") & F.col("found"))
               .groupBy("user_id")
               .agg(F.max_by(F.struct("n_upper", "n_lower", "n_lon", "n_lat"), F.col("address")).alias("n"))
               .select("user_id", "n.*", F.lit(True).alias("hit")))
    hit = F.coalesce(F.col("hit"), F.lit(False))
    result = (members.select("user_id", "address_upper", "address_lower", "longitude", "latitude")
              .join(applied, "user_id", "left")
              .select("user_id",
                      F.when(hit, F.col("n_upper")).otherwise(F.col("address_upper")).alias("address_upper"),
                      F.when(hit, F.col("n_lower")).otherwise(F.col("address_lower")).alias("address_lower"),
                      F.when(hit, F.col("n_lon")).otherwise(F.col("longitude")).alias("longitude"),
                      F.when(hit, F.col("n_lat")).otherwise(F.col("latitude")).alias("latitude"),
                      F.lit(False).alias("rejected")))
    unknown = (looked.filter(~F.col("known")).select("user_id").distinct()
               .select("user_id", F.lit(None).cast("string").alias("address_upper"),
                       F.lit(None).cast("string").alias("address_lower"),
                       F.lit(None).cast("double").alias("longitude"),
                       F.lit(None).cast("double").alias("latitude"), F.lit(True).alias("rejected")))
    rejects = looked.filter(~F.col("known") | ~F.col("found")).select(
        "user_id", "address", F.when(~F.col("known"), F.lit("unknown_member"))
        .otherwise(F.lit("not_geocoded")).alias("reason"))
    return result.unionByName(unknown), rejects


def _write_members(spark: SparkSession, members: DataFrame, changed: DataFrame, path: str) -> DataFrame:
    """Write ``members`` with the columns of ``changed`` (one row per member) replaced; return those columns."""
    replaced = [c for c in changed.columns if c != "user_id"]
    table = members.drop(*replaced).join(changed, "user_id").select(*members.columns)
    return write_table(spark, table, path).select("user_id", *replaced)


def userstack_apply_frames(spark: SparkSession, members: DataFrame, changes: DataFrame,
                           tag_terms: DataFrame, out_dir: str) -> DataFrame:
    """Apply stack changes, write the whole updated member table, and return the stack lists."""
    return _write_members(spark, members, apply_stack_changes(members, changes, tag_terms), out_dir)


def user_address_update_frames(spark: SparkSession, members: DataFrame, changes: DataFrame,
                               geo_places: DataFrame, out_dir: str) -> DataFrame:
    """Apply address changes; write the whole updated member table and the rejected changes."""
    result, rejects = apply_address_changes(members, changes, geo_places)
    rejects.write.parquet(f"{out_dir}/rejects")
    known = _write_members(spark, members, result.filter(~F.col("rejected")).drop("rejected"), f"{out_dir}/members")
    return known.withColumn("rejected", F.lit(False)).unionByName(result.filter("rejected"))
