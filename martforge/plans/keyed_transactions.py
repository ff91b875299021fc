"""The transactions mart specified by its key: all versions of every transaction.

Delivered lines are landed as they are, those without a transaction id are set
aside, and the rest are staged as in the daily chain.  Everything after that
comes from :class:`~martforge.plans.keyed.KeyedMart`, so missed dates load
together and a past date can be delivered again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.operators.versioned import VersionedTable
from martforge.operators.versions import TXN_COLUMNS
from martforge.plans.keyed import KeyedMart
from martforge.plans.transactions import _DIFFERS, KEY, STAGED_CTE, stage_rows
from martforge.sources.tables import read_table


class KeyedTransactions(KeyedMart):
    def __init__(self, spark: SparkSession, rules: DataFrame | None = None, prefix: str = ""):
        layers = {} if rules is None else {layer: quality.rules_from_table(rules, f"{layer}.transactions") for layer in ("stg", "inc", "dm")}
        super().__init__(spark, "transactions", [KEY], rules=layers, prefix=prefix)
        self.landed = VersionedTable(spark, self.table("stg", "_preload"), "load_date")
        self.set_aside = VersionedTable(spark, self.table("stg", "_quarantine"), "load_date")

    def reset(self) -> None:
        super().reset()
        self.landed.drop()
        self.set_aside.drop()

    def deliver(self, lines: DataFrame, dates: Iterable[dt.date] = (), correct: bool = False) -> dict[dt.date, str]:
        """Land and load delivered lines of any number of dates; see :meth:`KeyedMart.load`."""
        dates = list(dates)
        written = self.landed.write(lines, ())
        found = {*dates, *map(dt.date.fromisoformat, self.landed.written_parts(written))}
        self.landed.show(written, found)
        landed = self.landed.rows_of(found)
        self.set_aside.replace_found(landed.where(F.col(KEY).isNull()).dropDuplicates(["source_file", "line_no"]), found)
        return self.load(stage_rows(landed.where(F.col(KEY).isNotNull())), found, correct)


def keyed_transactions(spark: SparkSession, folder: str, prefix: str) -> KeyedTransactions:
    """An empty mart with the stored rules of ``folder``."""
    mart = KeyedTransactions(spark, read_table(spark, folder, "check_rules"), prefix)
    mart.reset()
    return mart


def txn_keyed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every transaction in the feed."""
    mart = KeyedMart(spark, "transaction_versions", [KEY])
    mart.reset()
    mart.load(stage_rows(read_table(spark, folder, "txn_feed").where(F.col(KEY).isNotNull())))
    return mart.history()


def txn_catch_up(spark: SparkSession, folder: str, stood_still="2026-10-15") -> DataFrame:
    """Load the feed up to a date, then all later dates together; returns the target."""
    mart, feed = keyed_transactions(spark, folder, "late"), read_table(spark, folder, "txn_feed")
    missed = F.col("load_date") > F.lit(stood_still).cast("date")
    mart.deliver(feed.where(~missed))
    mart.deliver(feed.where(missed))
    return mart.target().select(*TXN_COLUMNS)


#: The versions of every transaction in DuckDB SQL.
TXN_KEYED_HISTORY_SQL = f"""WITH {STAGED_CTE},
marked AS (SELECT *, row_number() OVER w = 1 OR {_DIFFERS} AS starts
           FROM staged WINDOW w AS (PARTITION BY transaction_id ORDER BY load_date))
SELECT {", ".join(c for c in TXN_COLUMNS if c != "load_date")}, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY transaction_id ORDER BY load_date) AS valid_to
FROM marked WHERE starts"""
