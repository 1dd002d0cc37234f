"""Incrementally update a stored report with new, late-arriving and rerun snapshots."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.analytics.segments import (
    CALENDAR,
    INVENTORY,
    SEGMENT_KEY,
    SegmentedReport,
)
from stockflow.operators.joins import splittable_join
from stockflow.operators.series import drop_null_keys
from stockflow.operators.snapshots import (
    overlay_snapshots,
    build_pruning_filter,
    union_snapshots,
    winning_runs,
    with_month,
)
from stockflow.schemas import (
    CAPTURE_TIME_COL,
    INCOMING_SNAPSHOTS,
    MONTH_COL,
    SIGHTING,
    SNAPSHOT_KEY,
    VARIANT_KEY,
    select_fields,
)
from stockflow.session import materialize
from stockflow.sources.stored import empty_dataframe
from stockflow.sources.tables import (
    SHOP_BUCKETS,
    read_path,
    scan_history,
    shop_table,
    snapshot_table,
)

# Takes segment keys and returns all current sightings for those segments, possibly with extra rows.
HistoryLookup = Callable[[DataFrame], DataFrame]

_SHOP_MONTH_KEY = ["shop_id", MONTH_COL]


def _build_shop_month_filter(
    segment_keys: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps sightings whose shop and month appear in ``segment_keys``.

    Shop-month pairs remain small enough to broadcast when the segment keys are not, which avoids shuffling the sightings.
    """
    shop_months = materialize(segment_keys.select(_SHOP_MONTH_KEY).distinct())
    return lambda df: splittable_join(
        with_month(df), shop_months, _SHOP_MONTH_KEY, "left_semi"
    )


class MaterializedReport:
    """A report stored in ``<path>/report``, built from the monthly segments in ``<path>/segments``.

    An update reads only the affected shops' buckets and writes only the affected variants. Sightings after
    a segment's end extend it. Only those that overlap a segment trigger a rescan of that shop and month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        definition: SegmentedReport,
        buckets: int = SHOP_BUCKETS,
    ) -> None:
        self._definition = definition
        empty_segments = definition.summarise(empty_dataframe(spark, SIGHTING))
        self._segments = shop_table(
            spark, f"{path}/segments", empty_segments.schema, SEGMENT_KEY, buckets
        )
        self.table = shop_table(
            spark,
            f"{path}/report",
            definition.combine(empty_segments).schema,
            VARIANT_KEY,
            buckets,
        )

    def start(self, history: DataFrame) -> None:
        """Initialize the report from the full history if it does not exist yet."""
        if not self.table.versions.newest():
            segments = self._segments.overwrite(
                self._definition.summarise(history), "start"
            )
            self.table.overwrite(self._definition.combine(segments), "start")

    def update(
        self,
        added: DataFrame,
        lookup_history: HistoryLookup,
        label: str,
        retracted: DataFrame | None = None,
    ) -> None:
        """Insert, update or delete report rows for the variants in the ``added`` and ``retracted`` sightings."""
        new_segments = materialize(self._definition.summarise(added))
        retracted_keys = (
            new_segments.limit(0)
            if retracted is None
            else with_month(drop_null_keys(retracted))
        ).select(SEGMENT_KEY)
        changed_keys = new_segments.select(SEGMENT_KEY).union(retracted_keys)
        if not self._segments.has(label):
            self._segments.upsert(
                self._changed_segments(new_segments, retracted_keys, lookup_history),
                label,
                keys=changed_keys,
            )
        # Each variant has one segment per month, so the read, semi join and aggregation can share one shuffle.
        variant_keys = changed_keys.select(VARIANT_KEY).distinct()
        segments = self._segments.read(touching=changed_keys, by=VARIANT_KEY).join(
            variant_keys, VARIANT_KEY, "left_semi"
        )
        self.table.upsert(self._definition.combine(segments), label, keys=changed_keys)

    def _changed_segments(
        self,
        new_segments: DataFrame,
        retracted_keys: DataFrame,
        lookup_history: HistoryLookup,
    ) -> DataFrame:
        existing_segments = materialize(
            self._segments.lookup(new_segments, SEGMENT_KEY)
        )
        segment_ends = existing_segments.select(
            *SEGMENT_KEY, F.col("last_seen").alias("end")
        )
        overlapping_segments = new_segments.join(segment_ends, SEGMENT_KEY).filter(
            F.col("first_seen") <= F.col("end")
        )
        rebuild_keys = materialize(
            overlapping_segments.select(SEGMENT_KEY).union(retracted_keys).distinct()
        )
        partial_segments = existing_segments.unionByName(new_segments)
        if rebuild_keys.isEmpty():
            return self._definition.splice(partial_segments)
        rebuilt_segments = self._definition.summarise(
            _build_shop_month_filter(rebuild_keys)(lookup_history(rebuild_keys))
        )
        extended_segments = self._definition.splice(
            partial_segments.join(rebuild_keys, SEGMENT_KEY, "left_anti")
        )
        return extended_segments.unionByName(
            rebuilt_segments.join(rebuild_keys, SEGMENT_KEY, "left_semi")
        )


class IncrementalReport:
    """A report over an immutable base history and the deliveries applied on top of it.

    The history is never copied or modified, and scans of it are pruned to the shops and time
    range affected by a delivery.
    """

    def __init__(
        self,
        history: DataFrame,
        path: str,
        definition: SegmentedReport,
        buckets: int = SHOP_BUCKETS,
    ) -> None:
        spark = history.sparkSession
        delivery_schema = select_fields(
            INCOMING_SNAPSHOTS, [*definition.input_columns, "run_no"]
        )
        self._history = history.select(definition.input_columns)
        self._deliveries = snapshot_table(spark, f"{path}/deliveries", delivery_schema)
        self._report = MaterializedReport(spark, path, definition, buckets)

    def start(self) -> None:
        """Initialize the report from the base history if it does not exist yet."""
        self._report.start(self._history)

    def apply(self, deliveries: DataFrame, batch_id: str) -> None:
        """Apply one batch idempotently: skip it if already applied, or resume it if interrupted."""
        label = f"batch-{batch_id}"
        if self._report.table.has(label):
            return
        snapshot_keys = materialize(
            self._deliveries.append(deliveries, label).select(SNAPSHOT_KEY).distinct()
        )
        prune = build_pruning_filter(snapshot_keys)

        def filter_affected(df: DataFrame) -> DataFrame:
            return splittable_join(prune(df), snapshot_keys, SNAPSHOT_KEY, "left_semi")

        previous_rows = union_snapshots(
            filter_affected(self._history),
            filter_affected(self._deliveries.read(before=label)),
        )
        retracted = materialize(
            previous_rows.select(*VARIANT_KEY, CAPTURE_TIME_COL).distinct()
        )
        self._report.update(
            winning_runs(filter_affected(self._deliveries.read())),
            self._merged,
            label,
            retracted,
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._report.table.read()

    def _merged(self, segment_keys: DataFrame) -> DataFrame:
        prune = build_pruning_filter(segment_keys)
        deliveries = _build_shop_month_filter(segment_keys)(
            prune(self._deliveries.read())
        )
        return overlay_snapshots(
            prune(self._history), materialize(winning_runs(deliveries))
        )


def _update_report(
    report: IncrementalReport, deliveries: DataFrame, batch_id: str
) -> DataFrame:
    report.start()
    report.apply(deliveries, batch_id)
    return report.read()


def update_inventory_report(
    spark: SparkSession,
    history: str,
    incoming: str,
    output: str,
    batch_id: str,
    buckets: int = SHOP_BUCKETS,
) -> DataFrame:
    """Apply one batch of incoming snapshots to the stored inventory report."""
    report = IncrementalReport(scan_history(spark, history), output, INVENTORY, buckets)
    return _update_report(
        report, read_path(spark, incoming, INCOMING_SNAPSHOTS), batch_id
    )


def update_calendar_report(
    spark: SparkSession,
    history: str,
    incoming: str,
    output: str,
    batch_id: str,
    buckets: int = SHOP_BUCKETS,
) -> DataFrame:
    """Apply one batch of incoming snapshots to the stored calendar report."""
    report = IncrementalReport(scan_history(spark, history), output, CALENDAR, buckets)
    return _update_report(
        report, read_path(spark, incoming, INCOMING_SNAPSHOTS), batch_id
    )
