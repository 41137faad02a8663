"""Entity resolution for accounts that belong to the same holder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.components import connected_components
from lastro.operators.relational import join_null_safe
from lastro.runtime import materialize
from lastro.schema import CLIENT


def linked_accounts(positions: DataFrame, balances: DataFrame) -> DataFrame:
    """Return each account with its holder ID and that holder's account count.

    Two accounts are linked if they have had the same name (trimmed, case-insensitive) and the same
    birth date. Each connected component is one holder, identified by its minimum account ID.
    """
    birth_dates = materialize(
        positions.filter(F.isnotnull(CLIENT))
        .select(CLIENT, F.to_date("data_nascimento").alias("day"))
        .distinct()
    )
    names = balances.select(CLIENT, F.lower(F.trim("nome_cliente")).alias("name"))
    names = names.filter(F.col("name") != "").distinct()
    components = connected_components(
        _links(names, birth_dates.filter(F.isnotnull("day")))
    )

    member_counts = components.groupBy(F.col("root").alias("holder_id")).count()
    accounts = (
        birth_dates.select(CLIENT)
        .distinct()
        .join(components.withColumnRenamed("node", CLIENT), CLIENT, "left")
        .select(CLIENT, F.coalesce("root", CLIENT).alias("holder_id"))
    )
    count_with_root = F.coalesce("count", F.lit(0)) + 1
    return join_null_safe(accounts, member_counts, ["holder_id"]).select(
        CLIENT, "holder_id", count_with_root.alias("holder_accounts")
    )


def _links(names: DataFrame, birth_dates: DataFrame) -> DataFrame:
    """Build enough edges to connect all accounts that share a name and birth date.

    Each account uses whichever of two strategies produces fewer rows. By default, its names are
    crossed with its birth dates, and each pair links to the minimum account ID with that pair.
    For a high-fanout account, which has many names and many dates, the accounts that share a name
    are instead intersected with those that share a date.
    """
    names, birth_dates = _filter_shared_keys(names, "name"), _filter_shared_keys(
        birth_dates, "day"
    )
    name_stats, date_stats = (
        df.groupBy(CLIENT).agg(
            F.count("*").alias(f"{key}s"), F.sum("holders").alias(f"by_{key}")
        )
        for df, key in ((names, "name"), (birth_dates, "day"))
    )
    high_fanout_ids = name_stats.join(date_stats, CLIENT).filter(
        "names * days > by_name + by_day"
    )
    high_fanout_ids = materialize(high_fanout_ids.select(CLIENT))

    def find_candidate_edges(df: DataFrame, key: str) -> DataFrame:
        hub_keys = df.join(high_fanout_ids, CLIENT, "semi").select(
            key, F.col(CLIENT).alias("hub")
        )
        return (
            join_null_safe(df, hub_keys, [key], "inner")
            .select(CLIENT, "hub")
            .distinct()
        )

    identities = (
        names.join(high_fanout_ids, CLIENT, "anti")
        .join(birth_dates, CLIENT)
        .drop("holders")
    )
    hubs = identities.groupBy("name", "day").agg(F.min(CLIENT).alias("hub"))
    edges = join_null_safe(identities, hubs, ["name", "day"], "inner").select(
        CLIENT, "hub"
    )
    return edges.union(
        find_candidate_edges(names, "name").intersect(
            find_candidate_edges(birth_dates, "day")
        )
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by multiple accounts, adding the count as ``holders``."""
    counts = (
        df.groupBy(key).agg(F.count("*").alias("holders")).filter(F.col("holders") > 1)
    )
    return materialize(join_null_safe(df, counts, [key], "inner"))
