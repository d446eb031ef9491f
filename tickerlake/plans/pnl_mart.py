"""The profit and loss mart, kept up to date from load to load.

Beside the mart, two tables are stored: each account's balance in a ticker
after every trade day, and all bars. A run adds the new trades to the balances
of their own accounts from the first new day on, however late it is, and works
out anew only the mart rows of those balances and of days with new bars. What
comes out as before is not written. The first run has nothing to compare with
and stores what it builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.operators import marts, positions
from tickerlake.session import materialize
from tickerlake.streaming.changes import ChangeTable

DAY = [*positions.POSITION_KEYS, "transaction_date"]
KEY = [*positions.POSITION_KEYS, "value_date"]
#: Balance columns and the day totals that add to them.
BALANCES = {"cumulative_shares": "shares", "cumulative_cost_basis": "cost", "cumulative_sell_proceeds": "proceeds"}


class PnlMart:
    """A mart under ``root``. Runs are numbered from 1; one that failed may be applied again."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        none = spark.createDataFrame([], schemas.STAGED_TRADES)
        balances = positions.end_of_day_position(none).select(*DAY, *BALANCES)
        rows = marts.user_pnl_from(balances, spark.createDataFrame([], schemas.STAGED_PRICES))
        self.columns = rows.columns
        self.balances = ChangeTable(spark, f"{self.root}/balances", DAY, balances.schema)
        self.mart = ChangeTable(spark, f"{self.root}/fct_user_pnl", KEY,
                                T.StructType([*rows.schema.fields, T.StructField("changed_in_run", T.IntegerType())]))

    def apply(self, trades: DataFrame, prices: DataFrame, run: int) -> None:
        """Bring the mart up to date with newly staged trades and bars."""
        prices.select("ticker", "price_date", "close_price").write.mode("overwrite").parquet(f"{self.root}/bars/run={run}")
        bars = self.spark.read.parquet(f"{self.root}/bars")
        new_bars = bars.where(F.col("run") == run).select("ticker", F.col("price_date").alias("transaction_date")).distinct()
        if not self.mart.has_batches(before=run):
            # No row is stored yet that a new one could equal, or that new bars could revalue.
            built = self.balances.add(positions.end_of_day_position(trades), run)
            self.mart.add(marts.user_pnl_from(built, bars.where(F.col("run") <= run)).withColumn("changed_in_run", F.lit(run)), run)
            return
        changed = self.balances.add(self._new_balances(trades, run), run)
        revalued = self.balances.read(before=run, among=new_bars).join(changed, DAY, "left_anti")
        touched = materialize(changed.unionByName(revalued))

        rows = materialize(marts.user_pnl_from(touched, bars.where(F.col("run") <= run)))
        keys = touched.select(*positions.POSITION_KEYS, F.col("transaction_date").alias("value_date"))
        before = self.mart.read(before=run, among=keys).where("shares_held IS NOT NULL").select(*self.columns)
        # Rows on both sides cancel out; what is left belongs to keys whose rows have changed.
        sides = rows.withColumn("_side", F.lit(1)).unionByName(before.withColumn("_side", F.lit(-1)))
        differing = materialize(sides.groupBy(*self.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0")
                                .select(*KEY).distinct())
        gone = differing.join(rows, KEY, "left_anti")  # stored as a key without values
        self.mart.add(rows.join(differing, KEY, "left_semi").unionByName(gone, allowMissingColumns=True)
                      .withColumn("changed_in_run", F.lit(run)), run)

    def _new_balances(self, trades: DataFrame, run: int) -> DataFrame:
        """Balances of the traded accounts from their first new trade day on."""
        new = materialize(positions.day_totals(trades))
        accounts = new.select(*positions.POSITION_KEYS).distinct()
        old = self.balances.read(before=run, among=accounts).select(*DAY, F.struct(*BALANCES).alias("old"))
        days = (new.withColumn("traded", F.lit(1)).unionByName(old, allowMissingColumns=True)
                .groupBy(*DAY).agg(F.max("old").alias("old"), *[F.sum(c).alias(c) for c in [*BALANCES.values(), "traded"]]))
        so_far = Window.partitionBy(*positions.POSITION_KEYS).orderBy("transaction_date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        summed = days.select(*DAY, F.last("old", ignorenulls=True).over(so_far).alias("old"),
                             *[F.sum(c).over(so_far).alias(c) for c in [*BALANCES.values(), "traded"]])
        kinds = self.balances.schema
        return summed.where("traded > 0").select(*DAY, *[
            positions.combine(F.col(f"old.{balance}"), F.col(added)).cast(kinds[balance].dataType).alias(balance)
            for balance, added in BALANCES.items()])

    def read(self, run: int) -> DataFrame:
        """The mart as of ``run``, with the number of the run that last changed the rows of each user, ticker and day."""
        return self.mart.read(before=run + 1).where("shares_held IS NOT NULL")
