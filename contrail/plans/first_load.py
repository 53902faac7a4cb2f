"""The first load: from a folder of CSV export files to the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..operators import messages as M
from ..operators.quality import instant
from ..sources.text_files import numbered_lines
from .operational import SNAPSHOT_TS_MS, OperationalTable, import_csv, parse_to
from .warehouse import NIGHTLY_NOW, Warehouse, nightly_run


def load_export(spark: SparkSession, folder: str, root: str, now: dt.datetime = NIGHTLY_NOW) -> Warehouse:
    """Take every CSV file of ``folder`` through the batch flow, into new tables under ``root``.

    The accepted records fill the operational table, the others go to
    ``quarantine`` with file, line and reason.  Every operational row is then
    captured as a snapshot change and landed, and the nightly job builds the
    star from what landed.
    """
    parsed = parse_to(spark, numbered_lines(spark, folder, f"{root}/lines"), f"{root}/parsed")
    flights = OperationalTable(spark, f"{root}/flights")
    import_csv(spark, parsed, flights, f"{root}/quarantine")
    snapshot = M.snapshot_changes(flights.read(), SNAPSHOT_TS_MS).select(F.struct("*").alias("row"))
    snapshot.select(*M.landed_columns("row", instant(now))).write.parquet(f"{root}/landed")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    nightly_run(warehouse, f"{root}/landed", "*.parquet", now, staging_schema=None)
    return warehouse
