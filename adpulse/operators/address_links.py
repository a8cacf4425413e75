"""How closely users share addresses with known fraudsters.

Suspicion starts at the guilty users and spreads over the graph of users and the addresses they
clicked from. Each round every user divides theirs among their addresses, and every address among its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: Share that comes from the neighbours; the rest stays with the guilty users.
SPREAD = 0.85
#: Rounds between checkpoints, which keep the plan short and lost executors cheap.
CUT_EVERY = 3


def address_links(clicks: DataFrame) -> DataFrame:
    """(user_id, ip, user_links, ip_links): each pair once, with how many links either side has."""
    links = clicks.select("user_id", "ip").distinct().checkpoint()
    per_user = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_links"))
    per_address = links.groupBy("ip").agg(F.count(F.lit(1)).alias("ip_links"))
    # Plain joins: counting over windows would bring all users of a shared address into one task.
    return links.join(per_user, "user_id").join(per_address, "ip").select("user_id", "ip", "user_links", "ip_links")


def shared_address_suspicion(clicks: DataFrame, guilty: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(user_id, suspicion) of every user with a click; no rows if no guilty user has one."""
    links = address_links(clicks).checkpoint()
    users = links.select("user_id").distinct()
    sources = users.join(guilty.select("user_id"), "user_id", "left_semi").withColumn("source", F.lit(1.0))
    n_sources = sources.count()
    if n_sources == 0:
        return users.limit(0).withColumn("suspicion", F.lit(0.0))
    start = users.join(sources, "user_id", "left").select(
        "user_id", (F.coalesce("source", F.lit(0.0)) / n_sources).alias("start")
    ).checkpoint()
    now = start.withColumnRenamed("start", "suspicion")
    for number in range(1, rounds + 1):
        # Only users and addresses that suspicion has reached take part.
        to_addresses = links.join(now.where("suspicion > 0"), "user_id").groupBy("ip").agg(
            F.sum(F.col("suspicion") / F.col("user_links")).alias("held")
        )
        to_users = links.join(to_addresses, "ip").groupBy("user_id").agg(
            F.sum(F.col("held") / F.col("ip_links")).alias("received")
        )
        now = start.join(to_users, "user_id", "left").select(
            "user_id", (SPREAD * F.coalesce("received", F.lit(0.0)) + (1 - SPREAD) * F.col("start")).alias("suspicion")
        )
        if number % CUT_EVERY == 0:
            now = now.checkpoint()
    return now
