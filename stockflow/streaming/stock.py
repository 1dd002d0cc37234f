"""Streaming jobs over the stock history: inventory report, daily sales and stock alerts."""

from abc import abstractmethod
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.analytics.segments import INVENTORY, SEGMENT_KEY
from stockflow.analytics.stock import detect_stock_alerts
from stockflow.analytics.trends import aggregate_daily_shop_sales
from stockflow.functions.times import local_date, month_start
from stockflow.operators.joins import splittable_join
from stockflow.operators.series import (
    preceding_window,
    collapse_snapshots,
    drop_null_keys,
    series_window,
    get_last_rows_per_period,
    peer_window,
    with_snapshot_changes,
)
from stockflow.operators.snapshots import build_pruning_filter, with_month
from stockflow.plans.incremental import MaterializedReport
from stockflow.schemas import (
    CAPTURE_TIME_COL,
    MONTH_COL,
    SIGHTING,
    VARIANT_KEY,
    select_fields,
)
from stockflow.session import materialize, run_concurrently
from stockflow.sizing import sized_tasks
from stockflow.sources.stored import StoredTable, empty_dataframe
from stockflow.sources.tables import SHOP_BUCKETS, shop_table, snapshot_table
from stockflow.streaming.job import BATCH_BYTES, StreamJob


class _HistoryStream(StreamJob):
    """Base class for jobs that log their input rows to ``<output>/sightings``.

    Late rows cause the log to be reread, so tasks are sized from both the inbox and the log.
    """

    def start(
        self, interval: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        # A streaming query copies the session config when it starts.
        with self._sized(self.spark):
            return super().start(interval, batch_bytes)

    def run(self, interval: str | None = None, batch_bytes: int = BATCH_BYTES) -> None:
        # File splits, however, use the original session's config at the time each batch is planned.
        with self._sized(self.spark):
            super().run(interval, batch_bytes)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with self._sized(self.spark), self._sized(batch.sparkSession):
            super()._process(batch, batch_id)

    def _sized(self, spark: SparkSession) -> AbstractContextManager:
        return sized_tasks(
            spark,
            self.inbox,
            f"{self.output}/sightings",
            row_size=len(self.schema) / len(SIGHTING),
        )


class InventoryReportStream(_HistoryStream):
    """Incrementally update the inventory report, handling late and out-of-order history rows."""

    schema = select_fields(SIGHTING, INVENTORY.input_columns)

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, buckets: int = SHOP_BUCKETS
    ) -> None:
        super().__init__(spark, inbox, output)
        self._sightings = snapshot_table(spark, f"{output}/sightings", self.schema)
        self._report = MaterializedReport(spark, output, INVENTORY, buckets)
        self.table = self._report.table

    def source(self) -> DataFrame:
        return drop_null_keys(self.watch_parquet())

    def apply(self, batch: DataFrame, label: str) -> None:
        new_rows = self._sightings.append(batch, label)
        self._report.update(
            new_rows,
            lambda segments: build_pruning_filter(segments)(self._sightings.read()),
            label,
        )


class _SeriesStream(_HistoryStream):
    """Base class for jobs whose output depends on a variant's current and previously observed stock.

    Results for the variants in a batch are computed with and without the batch, and only the delta
    is written. When a variant's rows arrive in order, the last two daily closing rows of each month
    are sufficient state. The log is read only for variants with a late row, from that row's month onward.
    """

    schema = select_fields(SIGHTING, [*VARIANT_KEY, CAPTURE_TIME_COL, "variant_qty"])

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, buckets: int
    ) -> None:
        super().__init__(spark, inbox, output)
        self._log = snapshot_table(spark, f"{output}/sightings", self.schema)
        self._month_ends = shop_table(
            spark, f"{output}/month_ends", self._log.schema, SEGMENT_KEY, buckets
        )

    @abstractmethod
    def restate(self, stock: DataFrame, label: str) -> None:
        """Apply the delta between the results for ``known_qty`` (before the batch) and ``variant_qty`` (after it)."""

    def source(self) -> DataFrame:
        return drop_null_keys(self.watch_parquet())

    def apply(self, batch: DataFrame, label: str) -> None:
        new_rows = self._log.append(collapse_snapshots(batch), label)
        stock = self._merge(self._past_of(new_rows, label), new_rows)
        month_ends = self._last_closes(stock).join(
            new_rows.select(SEGMENT_KEY).distinct(), SEGMENT_KEY, "left_semi"
        )
        run_concurrently(
            self.spark,
            lambda: self._month_ends.upsert(month_ends, label),
            lambda: self.restate(stock, label),
        )

    @staticmethod
    def _merge(history: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return the stock per snapshot with the new rows (``variant_qty``) and without them (``known_qty``).

        ``known_qty`` is null if the snapshot has only new rows. Both sums use the same sort as the
        downstream steps, so each task buffers its rows only once.
        """
        combined = history.withColumn("known_qty", F.col("variant_qty")).unionByName(
            new_rows, allowMissingColumns=True
        )
        qty_sums = [
            F.sum(name).over(peer_window()).alias(name)
            for name in ("variant_qty", "known_qty")
        ]
        return get_last_rows_per_period(
            combined.select(*VARIANT_KEY, CAPTURE_TIME_COL, *qty_sums),
            F.col(CAPTURE_TIME_COL),
        )

    def _past_of(self, new_rows: DataFrame, label: str) -> DataFrame:
        """Load enough stock history for the affected variants to compute the changes caused by the new rows."""
        start_times = materialize(
            new_rows.groupBy(VARIANT_KEY).agg(F.min(CAPTURE_TIME_COL).alias("start"))
        )
        is_late = F.max(CAPTURE_TIME_COL).over(
            series_window(F.desc(CAPTURE_TIME_COL))
        ) >= F.col("start")
        month_ends = self._month_ends.read(label, touching=start_times).join(
            start_times, VARIANT_KEY
        )
        month_ends = materialize(
            month_ends.withColumn(
                "replay_from", F.when(is_late, month_start(F.col("start")))
            )
        )

        late_variants = (
            month_ends.select(*VARIANT_KEY, "replay_from").dropna().distinct()
        )
        min_month, min_shop_id, max_shop_id = late_variants.agg(
            F.min("replay_from"), F.min("shop_id"), F.max("shop_id")
        ).first()
        is_replayed = F.coalesce(F.col(MONTH_COL) >= F.col("replay_from"), F.lit(False))
        history = month_ends.filter(~is_replayed).select(new_rows.columns)
        if min_month is None:
            return history
        pruning_filter = (F.col(MONTH_COL) >= min_month) & F.col("shop_id").between(
            min_shop_id, max_shop_id
        )
        log_rows = self._log.read(label).filter(pruning_filter)
        return materialize(
            history.union(
                splittable_join(log_rows, late_variants, VARIANT_KEY)
                .filter(is_replayed)
                .select(new_rows.columns)
            )
        )

    @staticmethod
    def _last_closes(stock: DataFrame) -> DataFrame:
        daily_closes = with_month(
            get_last_rows_per_period(stock, local_date(F.col(CAPTURE_TIME_COL)))
        )
        return get_last_rows_per_period(daily_closes, F.col(MONTH_COL), count=2)


class DailySalesStream(_SeriesStream):
    """Maintain daily units sold and closing stock per shop, correcting past days when late rows arrive."""

    _FIGURES = ("variants", "closing_stock", "units_sold")

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, buckets: int = SHOP_BUCKETS
    ) -> None:
        super().__init__(spark, inbox, output, buckets)
        schema = aggregate_daily_shop_sales(empty_dataframe(spark, self.schema)).schema
        key = ["shop_id", "sale_date"]
        self.table = StoredTable(
            spark,
            f"{output}/daily_sales",
            schema,
            key,
            MONTH_COL,
            month_start(F.col("sale_date")),
        )

    def restate(self, stock: DataFrame, label: str) -> None:
        old_stock = stock.filter(F.isnotnull("known_qty")).withColumn(
            "variant_qty", F.col("known_qty")
        )
        retractions = aggregate_daily_shop_sales(old_stock).withColumns(
            {name: -F.col(name) for name in self._FIGURES}
        )
        deltas = self._add_up(aggregate_daily_shop_sales(stock).union(retractions))
        has_changed = F.greatest(*map(F.abs, self._FIGURES)) > 0
        self.table.merge(materialize(deltas.filter(has_changed)), self._add_up, label)

    def _add_up(self, daily_sales: DataFrame) -> DataFrame:
        return daily_sales.groupBy(self.table.key).agg(
            *[F.sum(name).alias(name) for name in self._FIGURES]
        )


class StockAlertStream(_SeriesStream):
    """Emit sold-out, oversold and back-in-stock alerts, and retract those invalidated by late data."""

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, buckets: int = SHOP_BUCKETS
    ) -> None:
        super().__init__(spark, inbox, output, buckets)
        schema = detect_stock_alerts(
            with_snapshot_changes(empty_dataframe(spark, self.schema))
        ).schema
        key = [*VARIANT_KEY, CAPTURE_TIME_COL, "alert"]
        self.table = StoredTable(
            spark,
            f"{output}/alerts",
            schema,
            key,
            MONTH_COL,
            month_start(F.col(CAPTURE_TIME_COL)),
        )

    def restate(self, stock: DataFrame, label: str) -> None:
        previous_known_qty = F.last("known_qty", ignorenulls=True).over(
            preceding_window()
        )
        transitions = with_snapshot_changes(
            stock.withColumn("known_before", previous_known_qty)
        )
        old_cols = F.col("known_before").alias("previous_qty"), F.col(
            "known_qty"
        ).alias("variant_qty")
        new_cols = F.col("previous_qty"), F.col("variant_qty")
        versions = F.array(
            F.struct(*old_cols, F.lit(False).alias("stands")),
            F.struct(*new_cols, F.lit(True).alias("stands")),
        )
        changed_rows = transitions.filter(
            ~F.struct(*old_cols).eqNullSafe(F.struct(*new_cols))
        ).select(*VARIANT_KEY, CAPTURE_TIME_COL, F.inline(versions))
        alerts = materialize(detect_stock_alerts(changed_rows, carry=["stands"]))
        self.table.upsert(
            alerts.filter("stands"), label, keys=alerts.filter("NOT stands")
        )
