"""Find the account names that a misspelt posting name may mean.

Comparing every posting name with every account name would be a cross join. Two texts within ``d`` edits of each other
always share a key that both can work out alone:

* Short account names (up to ``SHORT`` characters): a text that is left after at most ``d`` deletions. It holds nearly the
  whole name, so only names that really are close meet.
* Longer ones: cut into ``d + 1`` pieces, of which ``d`` edits leave one whole, at most ``d`` places from where it was.

All pairs that meet are then checked by their exact distance.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SHORT = 32
#: Up to this many posting names to look for, their keys (some hundred each) are sent to the tasks that hold the account
#: names, so the far more numerous keys of those never move. Beyond it both sides are shuffled on the key.
MOST_SENT = 1000


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Names as people compare them: no accents, no case, and single blanks only between words."""
    def fold(name: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join(plain.lower().split())

    return names.map(fold, na_action="ignore")


def _deletions(text: Column, n: int) -> Column:
    """Every text that is left after deleting at most ``n`` characters."""
    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                           lambda i: F.concat(F.substring(t, 1, i - 1), F.substring(t, i + 1, F.length(t))))

    found = step = F.array(text)
    for _ in range(n):
        step = F.array_distinct(F.flatten(F.transform(step, without_one)))
        found = F.array_union(found, step)
    return found


def _piece(text: Column, length: Column, number: int, pieces: int, shift: int = 0) -> Column:
    """Key of piece ``number`` of a name of ``length`` characters, read from ``text`` at ``shift`` places from its own."""
    start, end = F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces)
    # substring counts from the end below position 1, and no piece can lie there.
    return F.when(start + shift >= 0, F.concat_ws("\n", length, F.lit(number), F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))))


def _account_keys(text: Column, d: int) -> Column:
    pieces = F.array(*[_piece(text, F.length(text), i, d + 1) for i in range(d + 1)])
    return F.when(F.length(text) <= SHORT, _deletions(text, d)).otherwise(pieces)


def _posting_keys(text: Column, d: int) -> Column:
    none = F.array().cast("array<string>")
    near = range(-d, d + 1)
    pieces = F.array(*[F.when(F.length(text) + more > SHORT, _piece(text, F.length(text) + more, i, d + 1, shift))
                       for more in near for i in range(d + 1) for shift in near])
    return F.concat(F.when(F.length(text) <= SHORT + d, _deletions(text, d)).otherwise(none),
                    F.when(F.length(text) > SHORT - d, F.array_compact(pieces)).otherwise(none))


def suggest_names(postings: DataFrame, accounts: DataFrame, max_distance: int = 2) -> DataFrame:
    """The nearest account names of every posting name that no account carries, ties included.

    ``distance`` counts inserted, deleted and replaced characters between the folded names (see ``fold_name``). A posting
    name with nothing within ``max_distance`` has one row without a candidate.
    """
    carried = accounts.where("name IS NOT NULL").groupBy(F.col("name").alias("candidate_name")).agg(F.countDistinct("id").alias("n_accounts"))
    wanted = postings.where("account_name IS NOT NULL").groupBy("account_name").agg(F.count("*").alias("n_postings"))
    wanted = wanted.join(carried, F.col("account_name") == F.col("candidate_name"), "left_anti").withColumn("asked", fold_name("account_name"))
    carried = carried.withColumn("found", fold_name("candidate_name"))

    asked, found = wanted.select("asked").distinct(), carried.select("found").distinct()
    def keyed(names: DataFrame, keys: Column) -> DataFrame:
        return names.select("*", F.explode(F.transform(keys, lambda k: F.xxhash64(k))).alias("key"))

    sought = keyed(asked, _posting_keys(F.col("asked"), max_distance))
    sought = F.broadcast(sought) if asked.count() <= MOST_SENT else sought
    met = keyed(found, _account_keys(F.col("found"), max_distance)).join(sought, "key").select("asked", "found").distinct()
    near = met.withColumn("distance", F.levenshtein("asked", "found", max_distance)).where("distance >= 0")
    nearest = near.join(near.groupBy("asked").agg(F.min("distance").alias("distance")), ["asked", "distance"])
    return wanted.join(nearest.join(carried, "found"), "asked", "left").select(
        "account_name", "candidate_name", "distance", F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"), "n_postings")
