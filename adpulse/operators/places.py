"""One canonical spelling for every place named in the clicks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    """What spellings of one name share. Spark has no function that composes Unicode."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip().lower()))


def place_dimension(clicks: DataFrame) -> DataFrame:
    """(province, city, canonical_province, canonical_city, clicks) per spelling of a place.

    Names are the same if they agree without outer blanks, in lower case and in composed
    Unicode. The spelling with the most clicks is canonical, the first by code point on ties;
    a city's spellings are counted over all spellings of its province. Only the spellings,
    not the clicks, pass through Python.
    """
    counted = clicks.groupBy("province", "city").agg(F.count(F.lit(1)).alias("clicks"))
    keyed = counted.select(
        "*", _name_key("province").alias("province_key"), _name_key("city").alias("city_key")
    )

    # Windows, not joins: a join's null check on the keys would be pushed below the count
    # and call Python for every click.
    totals = keyed.select(
        "*",
        F.sum("clicks").over(W.partitionBy("province_key", "province")).alias("province_clicks"),
        F.sum("clicks").over(W.partitionBy("province_key", "city_key", "city")).alias("city_clicks"),
    )
    province = F.min_by("province", F.struct(-F.col("province_clicks"), "province"))
    city = F.min_by("city", F.struct(-F.col("city_clicks"), "city"))
    return totals.select(
        "province",
        "city",
        province.over(W.partitionBy("province_key")).alias("canonical_province"),
        city.over(W.partitionBy("province_key", "city_key")).alias("canonical_city"),
        "clicks",
    )
