"""Collapses logged snapshots of growing conversations and renders the rest.

Chat services often log the whole conversation after every turn, so a dialogue of ten
turns appears ten times. Every conversation gets a rolling hash per turn prefix; one
whose full hash is a shorter prefix of another is a snapshot and is dropped. Of equal
conversations the one with the least id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.session import cut_lineage


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of every conversation that no other one continues.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns are
    ordered by turn, then role and text (nulls first); repeated rows count once. A null
    role is rendered as ``unknown``, a null text as nothing; for the comparison null and
    empty differ. Rows without a conv_id form one conversation.
    """
    ordered = turns.select("conv_id", F.struct("turn", "role", "text").alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_set("t")).alias("turns"))
    rolling = F.aggregate(
        "turns", F.struct(F.lit("").alias("last"), F.array().cast("array<string>").alias("all")),
        lambda acc, t: F.transform(F.array(F.md5(F.concat(acc["last"], F.to_json(F.struct(
            t["role"].alias("role"), t["text"].alias("text")))))), lambda h: F.struct(
                h.alias("last"), F.concat(acc["all"], F.array(h)).alias("all")))[0],
        lambda acc: acc["all"])
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")))), "\n")
    # read three times below, so the grouped conversations are written once
    chats = cut_lineage(ordered.select("conv_id", F.size("turns").alias("n_turns"), rolling.alias("prefixes"),
                                       rendered.alias("text")))
    whole = chats.select("conv_id", F.element_at("prefixes", -1).alias("hash"))
    first = whole.groupBy("hash").agg(F.min(F.struct("conv_id")).alias("c"))
    shorter = chats.select(F.explode(F.slice("prefixes", 1, F.col("n_turns") - 1)).alias("hash")).distinct()
    kept = first.join(shorter, "hash", "left_anti").select(F.col("c.conv_id").alias("kept_id"))
    return chats.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi").select(
        "conv_id", F.col("n_turns").cast("bigint").alias("n_turns"), "text")


def rendered_conversations(spark, sf_dir: str) -> DataFrame:
    """All maximal conversations as training text."""
    return collapse_snapshots(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
