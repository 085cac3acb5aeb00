"""Rank the elements of a linked list that no single machine can hold.

Whether an element hears heads or tails follows from its id and the round. Where heads is
followed by tails, the second is taken out of the list, and its predecessor remembers how
far it reaches. About a quarter leaves in each round, so all rounds together move a few
times the list's size. When few are left, one task ranks them, and those taken out get
their places from their predecessors, last round first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import stored

#: So many elements are ranked in one task, whatever the length of the list.
SHORT = 1 << 18


def _tails(element: str, number: int) -> Column:
    return F.col(element).isNotNull() & (F.xxhash64(F.lit(number), element) % 2 == 0)


def _rank_short(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places of a short list, by doubling the distance that each element looks ahead."""
    rows = pd.concat(list(frames), ignore_index=True)
    ids, end = rows["id"].to_numpy(), len(rows)
    order = np.argsort(ids)
    follows = ~rows["last"].to_numpy(bool)
    after = np.full(end + 1, end)
    after[:-1][follows] = order[np.searchsorted(ids[order], rows["next"].to_numpy()[follows])]
    left = np.append(np.where(follows, rows["steps"], 0), 0)
    for _ in range(end.bit_length()):
        left, after = left + left[after], after[after]
    if (after < end).any():
        raise ValueError("the links form a circle")
    yield pd.DataFrame({"id": ids, "place": left[:-1].max(initial=0) - left[:-1]})


def list_places(links: DataFrame, short: int = SHORT) -> DataFrame:
    """``id, place`` for ``links(id, next)``, two longs; the first element has place 0.

    There must be one list, and ``next`` is null for its last element.
    """
    live = stored(links.select("id", "next", F.lit(1).cast("long").alias("steps")), "list")
    removed = []
    while live.count() > short:
        number = len(removed)
        heads = ~_tails("id", number)
        before = live.where(heads & _tails("next", number)).select(
            F.col("next").alias("id"), F.col("id").alias("before"), F.col("steps").alias("reach")
        )
        joined = live.where(~heads).join(before, "id", "left").select(
            F.coalesce("before", "id").alias("id"), "next", (F.col("steps") + F.coalesce("reach", F.lit(0))).alias("steps"),
            F.when(F.col("before").isNotNull(), F.col("id")).alias("removed"), "reach",
        )
        none = F.lit(None).cast("long")
        rest = live.where(heads & ~_tails("next", number)).select("*", none.alias("removed"), none.alias("reach"))
        contracted = stored(joined.unionByName(rest), "contracted-list")
        removed.append(contracted.where("removed is not null").select("removed", F.col("id").alias("before"), "reach"))
        live = contracted.select("id", "next", "steps")
    # At most ``short`` rows.
    live = live.select("id", F.coalesce("next", "id").alias("next"), "steps", F.col("next").isNull().alias("last"))
    places = stored(live.repartition(1).mapInPandas(_rank_short, "id long, place long"), "list-places")
    for gone in reversed(removed):
        found = places.withColumnRenamed("id", "before").join(gone, "before")
        places = places.unionByName(
            stored(found.select(F.col("removed").alias("id"), (F.col("place") + F.col("reach")).alias("place")), "list-places")
        )
    return places
