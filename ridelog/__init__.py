"""ridelog: cleaning, consolidation and guarded appends for per-user trip logs on Spark.

A trip is a closed time interval ``[start_ts, end_ts]`` owned by a user, with an
origin and a destination station.  The package turns a raw, text-only export of
such trips into a clean table with one merged trip per chain of overlapping
rides, checks that table's integrity rules, and guards later inserts (batch or
streaming) against trips that would overlap stored ones.

Every operator is a function from DataFrames to DataFrames built on the
DataFrame API, so Catalyst plans, prunes and pushes down as usual.
"""

__all__ = ["schemas"]
