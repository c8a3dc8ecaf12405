"""Removing users' records from stored tables, and counting what goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.operators.common import broadcast_if_small
from visitlens.sources.messages import parsed_objects, typed_field

ADULT = 18


def minors(clients: DataFrame) -> DataFrame:
    """``uid`` of the clients known to be under age."""
    return clients.where(F.col("age") < ADULT).select("uid")


def owned(table: DataFrame) -> tuple[DataFrame, Column]:
    """A table and the expression of the user each of its rows belongs to.

    Messages belong to the ``uid`` within their ``value``, which is parsed once.
    """
    if "uid" in table.columns:
        return table, F.col("uid")
    return parsed_objects(table, table.columns), typed_field(F.col("_obj"), "uid", T.StringType())


def without_users(table: DataFrame, uids: DataFrame) -> DataFrame:
    """The rows of ``table`` that belong to none of ``uids`` or to nobody, as they are."""
    rows, owner = owned(table)
    gone = uids.select(F.col("uid").alias("_gone"))
    return rows.withColumn("_owner", owner).join(gone, F.col("_owner") == F.col("_gone"), "left_anti").select(table.columns)


def records_of(table: DataFrame, uids: DataFrame) -> DataFrame:
    """``uid`` and number of ``records`` for each of ``uids`` with any in ``table``."""
    rows, owner = owned(table)
    return rows.select(owner.alias("uid")).groupBy("uid").agg(F.count("*").alias("records")).join(uids, "uid", "left_semi")


def chosen_users(uids: DataFrame) -> DataFrame:
    """Distinct non-null ``uids``, stored once and sent to all tasks if they are few."""
    return broadcast_if_small(uids.select("uid").where("uid IS NOT NULL").distinct().checkpoint())
