"""Looking values up by keys of which a few may make up much of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS = 100_000


def look_up(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """``rows`` left-joined with ``table`` on ``key``; ``weight`` says how many rows each key has and is dropped.

    ``table`` is stored and has a key once. A small one is broadcast. Of a larger one only keys with over
    1 / BROADCAST_KEYS of all rows are, which cannot be more than BROADCAST_KEYS, so the shuffle
    for the other keys has no hot one.
    """
    size, total = table.agg(F.count("*"), F.sum(weight)).first()
    if size <= BROADCAST_KEYS:
        return rows.join(F.broadcast(table.drop(weight)), key, "left")
    often = F.col(weight) > total / BROADCAST_KEYS
    hot = F.broadcast(table.where(often).drop(weight))
    found = rows.join(hot, key)
    others = rows.join(hot.select(key), key, "left_anti").join(table.where(~often).drop(weight), key, "left")
    return found.unionByName(others)
