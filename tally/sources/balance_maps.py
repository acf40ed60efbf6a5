"""Saved balance stores: JSON objects from account text to balance.

A store is kept as shards; each save of a shard is one JSON text. Decoding uses
Spark's VARIANT type, so number and string values stay distinguishable ("12" is
not the number 12) and a key repeated in one text keeps its last value.
Corrupt, empty, ``null`` or non-object text decodes as an empty store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names that JSON numbers decode to.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _allow_repeated_keys(df: DataFrame) -> None:
    # A repeated key keeps its last value instead of failing the whole text.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def variant_number(v: Column) -> Column:
    """A JSON number as decimal(18,2), rounded half-up; null for any other value."""
    return F.when(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "decimal(18,2)"))


def read_balance_maps(saves: DataFrame) -> DataFrame:
    """Every key of every save: shard_id, saved_at, account and balance (null if not a number)."""
    _allow_repeated_keys(saves)
    as_map = F.try_variant_get(F.try_parse_json(F.col("map_json")), "$", "map<string,variant>")
    entries = saves.select("shard_id", "saved_at", F.explode(as_map).alias("account", "_value"))
    return entries.select("shard_id", "saved_at", "account", variant_number(F.col("_value")).alias("balance"))


def latest_saves(saves: DataFrame) -> DataFrame:
    """The latest save of each shard (saves equal in shard and time are copies)."""
    latest = F.max_by(F.struct("saved_at", "map_json"), F.col("saved_at"))
    return saves.groupBy("shard_id").agg(latest.alias("_s")).select("shard_id", "_s.saved_at", "_s.map_json")


def current_balances(saves: DataFrame) -> DataFrame:
    """The current store: each account's balance from the latest save of its shard.

    An account found in several current saves takes the later save, ties the
    higher shard id; non-number values are absent.
    """
    decoded = read_balance_maps(latest_saves(saves)).where(F.col("balance").isNotNull())
    pick = F.max_by(F.struct("balance", "shard_id", "saved_at"), F.struct("saved_at", "shard_id"))
    return (decoded.groupBy("account").agg(pick.alias("_p"))
            .select("account", "_p.balance", "_p.shard_id", "_p.saved_at"))


def shard_of(account: Column, n_shards: int) -> Column:
    """Shard number of an account: a stable hash of its text only."""
    return F.pmod(F.xxhash64(account), F.lit(n_shards)).cast("int")


def encode_balance_maps(balances: DataFrame, n_shards: int = 16) -> DataFrame:
    """One JSON map text per non-empty shard, keys ascending, values with two decimals.

    Rows are grouped by shard, so no row ever holds more than one shard of the
    store. Values are written as JSON numbers from their decimal text, never via
    floating point.
    """
    keyed = balances.select(shard_of(F.col("account"), n_shards).alias("shard"),
                            F.struct("account", F.col("balance").cast("decimal(28,2)").alias("balance")).alias("e"))
    grouped = keyed.groupBy("shard").agg(F.array_sort(F.collect_list("e")).alias("es"))
    return grouped.select("shard", F.to_json(F.map_from_entries("es")).alias("map_json"))


def compact_balance_maps(saves: DataFrame, n_shards: int = 16) -> DataFrame:
    """Rewrite the store as ``n_shards`` maps holding each current account exactly once."""
    return encode_balance_maps(current_balances(saves).select("account", "balance"), n_shards)


def write_balance_maps(maps: DataFrame, path: str) -> None:
    """Write shards as one JSON text per line."""
    maps.select("map_json").write.mode("overwrite").text(path)
