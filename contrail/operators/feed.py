"""Lenient reading of the flat flight feed.

Each value is parsed as a JSON object; a field that is missing or holds a
value of another type becomes NULL, and a value that is not a JSON object is
skipped.  The feed has its own types (text dates and flight numbers, doubles
for flags and cause delays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json_types as J
from ..schemas import FEED_COLUMNS


def parse_flat_feed(msgs: DataFrame, keep: tuple[str, ...] = ("timestamp", "partition",
                                                            "offset")) -> DataFrame:
    obj = F.try_variant_get(F.try_parse_json(F.col("value").cast("string")), "$",
                            "map<string,variant>")
    return (msgs.select(*keep, obj.alias("__obj")).where(F.col("__obj").isNotNull())
            .select(*keep, *[J.typed_or_null(F.col("__obj"), n, t).alias(n)
                             for n, t in FEED_COLUMNS]))
