"""What each quality filter contributes when several run one after another.

A document that fails two filters is removed by whichever comes first, so what a
filter removes depends on the order.  How many documents fail at least one of a
set of filters does not.  These *coalition* counts, one for each of the 32 sets,
settle every order: a filter removes the difference that it makes to the set of
those before it.

Its fair share over all orders (the Shapley value) is the least-squares fit of
additive contributions to the coalition counts, with the Shapley kernel as
weights and the contributions made to add up to all removals.  It is solved in
fractions, so the result is exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.exact_dedup import text_digest
from ridelog.llm.storage import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8.

    A: under 50 words.  B: under 65 distinct words in 100.  C: over 5 capital
    letters A-Z in 100 characters.  D: any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, docs, good, toxic``: how many documents of each source fail exactly the filters in ``fails``.

    A document also fails filter E when a smaller ``doc_id`` has the same text.
    So of each text all rows fail it but the first, and counting the first ones
    apart tells the rest without joining copies to each other.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    checked = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failures(text).alias("fails"), F.unhex(text_digest()).alias("digest")
    )
    rows = stored(checked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "failures")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "fails", "good", "toxic")).alias("row")).select("row.*")

    def counted(df: DataFrame, fails: Column, sign: int) -> DataFrame:
        sums = {"docs": F.lit(1), "good": F.col("good"), "toxic": F.col("toxic")}
        return df.groupBy("part", fails.alias("fails")).agg(*[(sign * F.sum(c)).alias(name) for name, c in sums.items()])

    own, copy = F.col("fails"), F.col("fails") + COPY
    parts = counted(first, own, 1).unionByName(counted(rows, copy, 1)).unionByName(counted(first, copy, -1))
    return parts.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def coalition_counts(fails: list[int], counts: list[int]) -> list[int]:
    """For each set of filters, as bits, how many documents fail at least one of them."""
    return [sum(n for f, n in zip(fails, counts) if f & members) for members in range(1 << len(FILTERS))]


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations given as rows of coefficients, each ending with its right-hand side."""
    size = len(rows)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's average removals over all orders, from the coalition counts."""
    n, everyone = len(FILTERS), len(removed) - 1
    equations = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for members in range(1, everyone):
        size = members.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if members >> i & 1]
        for i in inside:
            for j in inside:
                equations[i][j] += weight
            equations[i][-1] += weight * removed[members]
    # The last unknown is the multiplier that makes the values add up.
    for i in range(n):
        equations[i][n] = equations[n][i] = Fraction(1)
    equations[n][-1] = Fraction(removed[everyone])
    return solve(equations)[:n]


def audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters, from one part's failure counts."""
    fails = rows["fails"].tolist()
    docs, good, toxic = (coalition_counts(fails, rows[c].tolist()) for c in ("docs", "good", "toxic"))
    total, everyone = int(rows["docs"].sum()), len(docs) - 1
    shares = [int(v * factorial(len(FILTERS))) for v in shapley_values(docs)]
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = docs[after] - docs[before]
            out.append((
                rows["part"].iloc[0], "".join(FILTERS[j] for j in order), step, total - docs[after], removed, docs[1 << i] - removed,
                docs[everyone] - docs[everyone ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i],
            ))
            before = after
    return pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the five filters and step: what the step's filter removes, and what that costs.

    ``redundant`` counts failures removed by an earlier step, ``unique_fails``
    documents that fail this filter alone, ``good_lost`` and ``toxic_lost``
    removed documents with those labels, and ``shapley`` the filter's removals
    summed over all 120 orders.  Null texts count as empty and null sources as
    the source ``''``.  A row that repeats both id and text counts as a copy.
    Repeated labels of one document count once.  Without documents there are no
    rows.  A part reaches its task as 32 rows of counts at most.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit_part, SCHEMA)
