"""Selection of one representative row per duplicate group, for groups of any size.

The functions operate on a narrow *members* table: ``id``, ``row_key``, ``group``, and ``repeats``, the
number of input rows that the member represents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.text import text_or_empty
from fleetgauge.operators.joins import lookup, salted_join
from fleetgauge.workspace import materialise


def row_key(id_col: str, text_col: str) -> Column:
    """Return a digest of a row's id and text. Unlike a row number, it is stable across task retries."""
    id_str = F.col(id_col).cast("string")
    return F.unhex(
        F.sha2(
            F.concat_ws(
                ":",
                F.coalesce(F.length(id_str), F.lit(-1)),
                id_str,
                text_or_empty(text_col),
            ),
            256,
        )
    )


def _build_sort_key(*tiebreak_cols: str) -> Column:
    return F.struct(F.col("id").isNull().alias("unnamed"), "id", *tiebreak_cols)


def mark_group_representatives(members: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Add each group's ``group_size`` and smallest id, ``first_id``, to the materialised ``members``.

    ``is_first`` flags the member with that id, breaking ties by the smallest ``tiebreak_cols`` values.
    """
    groups = members.groupBy("group").agg(
        F.sum("repeats").alias("row_count"),
        F.min(_build_sort_key(*tiebreak_cols)).alias("first"),
    )
    duplicate_groups = materialise(groups.filter("row_count > 1"))
    min_sort_key = F.coalesce("first", _build_sort_key(*tiebreak_cols))
    return salted_join(
        members, duplicate_groups, ["group"], "left", counts=duplicate_groups
    ).select(
        *members.columns,
        F.coalesce("row_count", F.lit(1)).alias("group_size"),
        min_sort_key["id"].alias("first_id"),
        (min_sort_key == _build_sort_key(*tiebreak_cols)).alias("is_first"),
    )


def select_representative_rows(
    docs: DataFrame, members: DataFrame, key: Column
) -> DataFrame:
    """Return one full row of ``docs`` per group of the materialised ``members``, joining ``key`` to ``row_key``.

    The row with the smallest id is kept. Ties are broken by key, then by the row cast to a string.
    The documents are not shuffled as long as the measured size of the keys to drop is small.
    """
    representatives = members.groupBy("group").agg(
        F.min(_build_sort_key("row_key"))["row_key"].alias("row_key")
    )
    counts = members.groupBy("row_key").agg(F.sum("repeats").alias("row_count"))
    flagged_keys = counts.join(
        representatives.select("row_key", F.lit(True).alias("wins")), "row_key", "left"
    )
    duplicate_keys = materialise(flagged_keys.filter("wins IS NULL OR row_count > 1"))

    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    flagged_rows = lookup(
        rows, duplicate_keys, ["row_key"], "left", counts=duplicate_keys
    )
    deduplicated = flagged_rows.filter("row_count IS NULL").select("row")
    if not duplicate_keys.filter("wins").isEmpty():
        first_per_key = (
            flagged_rows.filter("wins")
            .groupBy("row_key")
            .agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
        )
        deduplicated = deduplicated.union(first_per_key.select("row"))
    return deduplicated.select("row.*")
