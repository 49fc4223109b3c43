"""Reading the corpus tables, and writing intermediate ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.session import new_work_dir

#: Places of a ``BitTable``: 4 MB, however many ids it is made from.
TABLE_BITS = 1 << 25
_PART_BITS = 1 << 15


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then start from files that every executor can read, however
    many executors were lost since, and do not repeat the work before them.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_place(column: str) -> Column:
    """The place of a value in a ``BitTable``."""
    return F.pmod(F.xxhash64(column), F.lit(TABLE_BITS))


class BitTable:
    """Tells which rows may have one of many ids, without a join.

    It never misses an id; of other rows it lets through one in hundreds for
    each hundred thousand ids.
    """

    def __init__(self, ids: DataFrame, column: str) -> None:
        place = hash_place(column)
        parts = ids.groupBy(F.floor(place / _PART_BITS).alias("part")).agg(F.bitmap_construct_agg(place % _PART_BITS).alias("bits"))
        self._bytes = np.zeros((TABLE_BITS // _PART_BITS, _PART_BITS // 8), np.uint8)
        for row in parts.collect():
            self._bytes[row.part] = np.frombuffer(row.bits, np.uint8)

    def holds(self, places: np.ndarray) -> np.ndarray:
        return (self._bytes.reshape(-1)[places >> 3] >> (places & 7) & 1).astype(bool)


def without_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not in ``ids``; only rows that may be are shuffled."""
    bits = BitTable(ids, column)

    @F.pandas_udf("boolean")
    def may_hold(places: pd.Series) -> pd.Series:
        return pd.Series(bits.holds(places.to_numpy()))

    found = may_hold(hash_place(column))
    return df.where(~found).union(df.where(found).join(ids, column, "left_anti").select(*df.columns))
