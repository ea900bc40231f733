"""Ordered admission: which offers are accepted when they are tried one after another.

An offer is accepted unless it clashes with one accepted before it, and refused
offers block nothing.  That is sequential, but only among offers that can reach
each other through clashes.  Such *components* are tried side by side, each in
order of arrival by one task.

A component too large for that is worked off in rounds.  One round tries only
its first arrivals, then drops every other offer that clashes with those
accepted, by counts and in parallel.  What is left lies between the accepted
trips and falls apart into far smaller components, unless the offers arrive in
the very order of their times; so each round takes four times as many as the
last, and the number of rounds grows with the logarithm of the component.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.intervals import local_micros
from ..session import materialize
from .components import connected_components
from .groups import overlap_groups
from .interval_join import overlap_counts

# Most offers of one component that one task tries in the first round.
AT_ONCE = 10_000
# First arrivals are picked in shares of this many; Spark cuts a share down
# before the shuffle while its limit is not above 1,000.
SHARE = 1_000


def try_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Labels offers sorted by (component, unit) accepted or refused, one unit at a time.

    A unit's offers must not clash with each other; it is accepted when none
    clashes with a unit accepted before it.  Accepted trips are disjoint, so one
    binary search finds any clash.  Memory holds the accepted trips of one
    component and the offers of one unit.
    """
    component = unit = None
    kept: dict[int, tuple[list[int], list[int]]] = {}
    waiting: list[tuple] = []

    def settle() -> list[tuple[int, bool]]:
        places, free = [], True
        for _, user, start, end in waiting:
            starts, ends = kept.setdefault(user, ([], []))
            before = bisect_right(starts, end) - 1
            free = free and (before < 0 or ends[before] < start)
            places.append((starts, ends, start, end))
        if free:
            for starts, ends, start, end in places:
                at = bisect_right(starts, start)
                starts.insert(at, start)
                ends.insert(at, end)
        return [(row_id, free) for row_id, *_ in waiting]

    for batch in batches:
        out: list[tuple] = []
        columns = (batch[c].tolist() for c in ("component", "unit", "row_id", "user", "start_us", "end_us"))
        for of, new, *offer in zip(*columns):
            if (of, new) != (component, unit):
                out += settle()
                waiting = []
                if of != component:
                    kept = {}
                component, unit = of, new
            waiting.append(tuple(offer))
        yield pd.DataFrame(out, columns=["row_id", "accepted"])
    yield pd.DataFrame(settle(), columns=["row_id", "accepted"])


def _with_components(offers: DataFrame, unit: Sequence[str], by: str) -> DataFrame:
    """``offers`` with ``component``: offers of different components never affect each other."""
    grouped = overlap_groups(offers, by=by).withColumn("component", F.xxhash64(by, "group_start")).drop("group_start")
    if "row_id" in unit:
        return grouped
    # Offers of one unit share a fate, which ties their groups together.
    tied = grouped.withColumn("__unit", F.xxhash64(*unit)).transform(materialize)
    first = tied.groupBy("__unit").agg(F.min("component").alias("__first"))
    edges = tied.join(first, "__unit").select(F.col("component").alias("a"), F.col("__first").alias("b"))
    roots = connected_components(edges)
    found = tied.join(roots, F.col("component") == F.col("node"), "left")
    return found.withColumn("component", F.coalesce("root", "component")).drop("__unit", "node", "root")


def _first_arrivals(offers: DataFrame, unit: Sequence[str], shares: int) -> DataFrame:
    """The first units of every component, about ``shares * SHARE`` offers of it, and all of a small one.

    Each share keeps its own first arrivals.  They are complete up to the
    earliest point at which one of the shares was cut.
    """
    share = F.pmod(F.xxhash64("row_id"), F.lit(shares))
    dealt = offers.withColumns({"__share": share, "__turn": F.struct(*unit)})
    rank = F.rank().over(Window.partitionBy("component", "__share").orderBy("__turn"))
    heads = dealt.withColumn("__rank", rank).where(F.col("__rank") <= SHARE).drop("__rank").transform(materialize)
    filled = heads.groupBy("component", "__share").agg(F.count("*").alias("n"), F.max("__turn").alias("last"))
    cut = filled.where(F.col("n") >= SHARE).groupBy("component").agg(F.min("last").alias("__cut"))
    complete = heads.join(cut, "component", "left").where("__cut is null or __turn <= __cut")
    return complete.select(offers.columns)


def accept_in_turns(offers: DataFrame, unit: Sequence[str] = ("arrived_at", "row_id"), by: str = "user_id", at_once: int = AT_ONCE) -> DataFrame:
    """``row_id`` of the offers that are accepted when units are tried in the order of ``unit``.

    ``unit`` names the columns that tell apart what is accepted or refused as a
    whole: single offers, or with ``("arrived_at",)`` all that arrived together.
    Needs valid offers whose units hold no clash in themselves.
    """
    accepted, shares = [], 8
    while True:
        linked = _with_components(offers, unit, by).transform(materialize)
        largest = linked.groupBy("component").count().agg(F.max("count")).first()[0] or 0
        turn = linked if largest <= at_once else _first_arrivals(linked, unit, shares)
        tried = (
            turn.repartition("component")
            .sortWithinPartitions("component", *unit)
            # Whole numbers, because pandas times end in the year 2262.
            .select(
                "component", F.xxhash64(*unit).alias("unit"), "row_id", F.col(by).alias("user"),
                local_micros("start_ts").alias("start_us"), local_micros("end_ts").alias("end_us"),
            )
            .mapInPandas(try_in_order, "row_id long, accepted boolean")
            .transform(materialize)
        )
        accepted.append(tried.where("accepted").select("row_id"))
        if largest <= at_once:
            return reduce(DataFrame.unionByName, accepted)
        waiting = linked.join(tried, "row_id", "left_anti")
        checked = overlap_counts(waiting, linked.join(accepted[-1], "row_id", "left_semi"), by).transform(materialize)
        refused = checked.where("clashes > 0").select(*unit).distinct()
        offers = checked.join(refused, list(unit), "left_anti").select(offers.columns)
        shares *= 4
