"""Country groups: the classification table, its membership list and roll-ups.

The classification has one column per scheme (LDC, G33, ..., Income) holding
the group name when an area belongs. Groups overlap, so an area counts in
every group it belongs to and group totals do not add up to a world total.
The classification covers a fixed list of areas, so it is always broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE = "Code"


def scheme_columns(classification: DataFrame, code: str = CODE) -> list[str]:
    """Scheme columns: all but the code and those naming a source, case ignored."""
    return [c for c in classification.columns if c != code and "source" not in c.lower()]


def group_membership(classification: DataFrame, code: str = CODE) -> DataFrame:
    """One row per area and scheme it belongs to: areacode, scheme, group_name.

    NULL and blank cells give no row; group names are trimmed.
    """
    schemes = scheme_columns(classification, code)
    long = classification.select(
        F.col(code).cast("int").alias("areacode"),
        F.explode(
            F.array(*[
                F.struct(F.lit(s).alias("scheme"), F.trim(F.col(s).cast("string")).alias("group_name"))
                for s in schemes
            ])
        ).alias("m"),
    ).select("areacode", "m.scheme", "m.group_name")
    return long.where(F.col("group_name").isNotNull() & (F.col("group_name") != "")).distinct()


def members(membership: DataFrame, schemes: Sequence[str]) -> DataFrame:
    """areacode, group_name for the chosen schemes (names compared ignoring case).

    An area counts once in each group, even when two schemes name the same group.
    """
    wanted = [s.lower() for s in schemes]
    return (
        membership.where(F.lower("scheme").isin(wanted))
        .select("areacode", "group_name")
        .distinct()
    )


def study_areas(classification: DataFrame, code: str = CODE,
                old: tuple[str, str] = ("OldGroupOF103", "oldGroup"),
                new: tuple[str, str] = ("NewGroupOF92", "newGroup")) -> DataFrame:
    """Areas of interest: members of the old or the new study group (exact text)."""
    in_old = F.coalesce(F.col(old[0]) == old[1], F.lit(False))
    in_new = F.coalesce(F.col(new[0]) == new[1], F.lit(False))
    return (
        classification.select(F.col(code).cast("int").alias("areacode"),
                              in_old.alias("in_old"), in_new.alias("in_new"))
        .where(F.col("in_old") | F.col("in_new"))
        .groupBy("areacode")
        .agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))
    )


def region_column(classification: DataFrame, scheme: str, code: str = CODE) -> str:
    """First column, in table order, whose name contains the scheme but not 'source'."""
    for c in classification.columns:
        low = c.lower()
        if c != code and scheme.lower() in low and "source" not in low:
            return c
    raise ValueError(f"no classification column matches scheme {scheme!r}")


def add_region(df: DataFrame, classification: DataFrame, scheme: str = "Income",
               code: str = CODE, key: str = "areacode", name: str = "region") -> DataFrame:
    """Attach each row's group under one scheme; NULL when absent or blank."""
    column = region_column(classification, scheme, code)
    lookup = classification.select(
        F.col(code).cast("int").alias(key),
        F.nullif(F.trim(F.col(column).cast("string")), F.lit("")).alias(name),
    )
    return df.join(F.broadcast(lookup), key, "left")


def group_rollup(df: DataFrame, membership: DataFrame, measures: Sequence[str],
                 by: Sequence[str] = (), key: str = "areacode") -> DataFrame:
    """Sum measures from areas up to groups, keeping the other keys in ``by``.

    ``membership`` holds the area key, group_name and optionally the scheme,
    which ``by`` may then name.

    Aggregate to the area level before calling this: the membership join then
    multiplies only pre-aggregated rows.
    """
    joined = df.join(F.broadcast(membership), key)
    return joined.groupBy("group_name", *by).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures]
    )
