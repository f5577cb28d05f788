"""Routing of labelled rows by their raw label text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .enrich import FRAUD, NONFRAUD


def route_by_label(df: DataFrame, label: str = "is_fraud") -> tuple[DataFrame, DataFrame]:
    """(fraud, nonfraud): rows whose label is exactly 1 and exactly 0.

    Works on raw text ('1'/'0') and on integer labels alike; NULL and any other
    value reach neither side.
    """
    c = F.col(label).cast("string")
    return df.where(c == FRAUD), df.where(c == NONFRAUD)


def route_name(label: str = "is_fraud"):
    """Which table a raw label text is routed to: fraud, nonfraud or none."""
    c = F.col(label)
    return (F.when(c == FRAUD, F.lit("fraud"))
            .when(c == NONFRAUD, F.lit("nonfraud"))
            .otherwise(F.lit("none")))


def union_labelled(nonfraud: DataFrame, fraud: DataFrame) -> DataFrame:
    """Both labelled tables as one, duplicates kept (UNION ALL by column name)."""
    return nonfraud.unionByName(fraud)
