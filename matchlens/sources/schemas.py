"""Declared schemas of the raw and curated layers.

Nothing is inferred: JSON inference reorders fields and CSV inference reads
the data twice, and neither is stable enough for a positional contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# The four fixed leading columns of a match row, in file order.
MATCH_HEADER = ("winner", "cluster_id", "game_mode", "game_type")

HERO_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("localized_name", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
    ]
)

LOBBY_RECORD = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)

CLUSTER_RECORD = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)

# Wrapping key of each dimension document and the record schema under it.
DIMENSION_RECORDS = {
    "heroes": HERO_RECORD,
    "lobbies": LOBBY_RECORD,
    "regions": CLUSTER_RECORD,
}

MATCH_DETAILS = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("cluster_id", T.LongType()),
        T.StructField("winner", T.StringType()),
        T.StructField("lobby", T.StringType()),
    ]
)

MATCH_PICKS = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("hero", T.StringType()),
        T.StructField("team", T.StringType()),
    ]
)

REGIONS = T.StructType(
    [T.StructField("cluster_id", T.LongType()), T.StructField("region", T.StringType())]
)


def wrapped_dimension(entity: str, record: T.StructType) -> T.StructType:
    """Schema of one JSON document wrapping an array of records under ``entity``."""
    return T.StructType([T.StructField(entity, T.ArrayType(record))])


def match_schema(hero_names: Sequence[str]) -> T.StructType:
    """All-text schema of a match row: the four header columns, then one per hero."""
    return T.StructType(
        [T.StructField(n, T.StringType()) for n in (*MATCH_HEADER, *hero_names)]
    )
