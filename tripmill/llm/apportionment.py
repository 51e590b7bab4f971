"""Sainte-Lague apportionment of any number of seats, as a DataFrame transformation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_sainte_lague(parties: DataFrame) -> DataFrame:
    """Add a ``seats`` column that apportions the ``house_seats`` of each ``house`` to its parties by ``votes``.

    Seats go to the highest quotients ``votes / 1, votes / 3, votes / 5, ...``, with ties going to the smaller
    ``party`` id. A house with no votes allocates no seats. Each house is one window partition, so the number
    of parties per house must be bounded; the number of seats need not be.

    Not every quotient is generated. The rounding error is at most half a seat per party, so decreasing
    and increasing the house size by that total gives bounds on the last winning quotient. Only the
    quotients within those bounds, two per party on average, are ranked.
    """
    window = Window.partitionBy("house")
    vote_share = F.coalesce(
        F.try_divide("votes", F.sum("votes").over(window)), F.lit(0.0)
    )
    margin = F.count("*").over(window) / 2 + 1

    def round_quota(seats: Column) -> Column:
        return F.greatest(F.floor(vote_share * seats + 0.5), F.lit(0))

    bounds_df = parties.withColumns(
        {
            "certain": round_quota(F.col("house_seats") - margin),
            "possible": round_quota(F.col("house_seats") + margin),
        }
    ).withColumn("open_seats", F.col("house_seats") - F.sum("certain").over(window))
    # Include a row for each party's last guaranteed seat so that every party appears in the output.
    candidates_df = bounds_df.withColumn(
        "seat", F.explode(F.sequence("certain", "possible"))
    )
    is_contested = F.col("seat") > F.col("certain")
    quotient = F.when(is_contested, F.col("votes") / (2 * F.col("seat") - 1))
    rank = F.row_number().over(
        window.orderBy(quotient.desc_nulls_last(), "party", "seat")
    )
    allocated_df = candidates_df.withColumn(
        "won", ~is_contested | (rank <= F.col("open_seats"))
    ).filter("won")
    return allocated_df.groupBy(*parties.columns).agg(F.max("seat").alias("seats"))
