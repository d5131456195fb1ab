"""An up-to-date list of the spells in which accounts are overdrawn.

The state of an account is its closing balance of each posting day, with the id of
the posting that set it.  Only a greater id changes a day, so neither repeated
postings nor their order matter, and a late one may split or join earlier spells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.dates import parse_yymmdd
from ..session import checkpointed
from ..sources.stage import read_version, stage_table, versions

CLOSINGS = "account_id long, day int, trans_id long, balance double"
STATE = "day array<int>, trans_id array<long>, balance array<double>"
SPELLS = "account_id long, first_day int, last_day int, lowest_balance double"


def last_of_day(closings: pd.DataFrame) -> pd.DataFrame:
    """The posting with the greatest id of each account and day."""
    return closings.sort_values("trans_id").drop_duplicates(["account_id", "day"], keep="last")


def spells_of(closings: pd.DataFrame) -> pd.DataFrame:
    """Runs of overdrawn days of one account, from the balances of its posting days
    in order.  A run ends the day before a posting day that isn't overdrawn."""
    day, balance = closings["day"].to_numpy(), closings["balance"].to_numpy()
    edges = np.flatnonzero(np.diff(np.concatenate([[False], balance < 0, [False]]).astype(int)))
    starts, ends = edges[::2], edges[1::2]
    return pd.DataFrame({
        "first_day": day[starts], "last_day": pd.array([day[e] - 1 if e < len(day) else None for e in ends], "Int32"),
        "lowest_balance": [balance[s:e].min() for s, e in zip(starts, ends)]})


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = [pd.DataFrame(dict(zip(("day", "trans_id", "balance"), state.get))).assign(account_id=key[0])] if state.exists else []
    closings = last_of_day(pd.concat([*known, *batches])).sort_values("day")
    state.update(tuple(closings[name].tolist() for name in ("day", "trans_id", "balance")))
    spells = spells_of(closings)
    if spells.empty:        # says that earlier spells are gone
        spells = pd.DataFrame({"first_day": pd.array([None], "Int32"), "last_day": pd.array([None], "Int32"), "lowest_balance": [None]})
    yield spells.assign(account_id=key[0])[["account_id", "first_day", "last_day", "lowest_balance"]]


def watch_overdrafts(postings: DataFrame, table: str, progress: str, **trigger) -> StreamingQuery:
    """Keep the staged table ``table`` current while ``postings``, a stream of raw
    postings, arrive.

    Each micro-batch replaces the spells of the accounts it touches and publishes the
    whole list as a new version, so the list costs one write a trigger.  ``progress``
    is the folder that a restarted stream goes on from; a micro-batch that is done
    again has the same result.  ``trigger`` is passed on, such as
    ``availableNow=True`` or ``processingTime="5 minutes"``.
    """
    def reduce_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A busy account reaches its state as one row per day and part.
        for batch in batches:
            yield last_of_day(batch)

    def publish(changed: DataFrame, _: int) -> None:
        changed = checkpointed(changed.withColumns({
            name: F.date_from_unix_date(name) for name in ("first_day", "last_day")}))
        spells = changed.where("first_day is not null").select(
            "account_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), "lowest_balance")
        if versions(changed.sparkSession, table):
            untouched = read_version(changed.sparkSession, table).join(
                changed.select("account_id").distinct(), "account_id", "left_anti")
            spells = spells.unionByName(untouched)
        stage_table(spells, table)

    closings = postings.select("account_id", F.unix_date(parse_yymmdd("date")).alias("day"), "trans_id", "balance") \
        .mapInPandas(reduce_part, CLOSINGS)
    changed = closings.groupBy("account_id").applyInPandasWithState(
        _follow, SPELLS, STATE, "update", GroupStateTimeout.NoTimeout)
    return changed.writeStream.outputMode("update").foreachBatch(publish) \
        .option("checkpointLocation", progress).trigger(**trigger).start()
