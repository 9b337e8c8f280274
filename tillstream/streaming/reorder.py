"""Reorder a change stream into log order for order-sensitive jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import micros
from tillstream.storage.layout import Layout
from tillstream.storage.table import BatchId
from tillstream.storage.workspace import Workspace
from tillstream.streaming.runner import BatchHandler, is_continuous_mode

# How long a change is buffered, in commit time, in case it arrived out of order. Adds the same latency to results.
MAX_REORDER_DELAY = timedelta(hours=2)
RELEASE_ROWS_SETTING = "spark.tillstream.maxRowsPerRelease"
DEFAULT_RELEASE_ROWS = 2_000_000_000
# Spark lists up to this many directories without launching a listing job.
_MAX_FOLDERS = 32


class ReorderBuffer:
    """Buffers deduplicated changes in the `waiting` table and passes them to `handler` in ascending `seq` ranges.

    `columns` must include `seq` and `committed_at`. A scheduled job buffers its entire backlog before releasing any
    of it, so only ordering across runs matters. A change that arrives after a higher seq was released is too late to
    be reordered. It is never dropped, but written to the `stragglers` table for later repair.

    A release only advances a high-water mark. Released changes stay in `waiting` until they make up half of the table
    or it has too many directories, so that a small batch does not rewrite hours of buffered changes.
    """

    def __init__(
        self,
        workspace: Workspace,
        columns: str,
        handler: BatchHandler,
        max_delay: timedelta,
    ):
        self.spark = workspace.spark
        self.consume = handler
        self.allowance = max_delay
        self.waiting = workspace.table(
            "waiting_changes", Layout(columns, sort_by=("seq",))
        )
        self.stragglers = workspace.table("straggling_changes", Layout(columns))

    def land(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Buffer an already deduplicated batch. In continuous mode, also release any eligible changes."""
        if not self.waiting.has(batch_id):
            self._store(changes, batch_id)
        if is_continuous_mode(self.spark):
            self.release()

    def release(self, end_of_input: bool = False) -> None:
        """Release the changes whose reorder delay has elapsed, or all changes if `end_of_input` is set."""
        # Ranges are committed before any is consumed, so a restart replays the same ranges with the same batch IDs.
        self._consume_ranges()
        metadata = self.waiting.notes()
        buffered = _filter_after_seq(self.waiting.read(), metadata.get("released"))
        row_count, end_seqs = self._ranges(
            buffered if end_of_input else self._due(buffered, metadata.get("now") or 0)
        )
        if end_seqs:
            ranges = {
                "start": metadata.get("released"),
                "ends": end_seqs,
                "released": end_seqs[-1],
            }
            self.waiting.annotate(
                {
                    "complete": end_of_input,
                    "spent": metadata.get("spent", 0) + row_count,
                    **ranges,
                }
            )
            self._consume_ranges()
        elif end_of_input and not metadata.get("complete"):
            self.waiting.annotate({"complete": True})

    def _store(self, changes: DataFrame, batch_id: BatchId) -> None:
        metadata = self.waiting.notes()
        is_late = (F.col("seq") <= F.lit(metadata.get("released"))).eqNullSafe(True)
        latest_aggs = F.max("seq"), F.unix_micros(F.max_by("committed_at", "seq"))
        row_count, late_count, max_seq, now_micros = changes.agg(
            F.count("*"), F.count_if(is_late), *latest_aggs
        ).first()
        if row_count and metadata.get("complete"):
            raise RuntimeError(
                f"new changes arrived after the input of {self.waiting.path} was declared complete"
            )
        if late_count:
            self.stragglers.append(changes.where(is_late), batch_id)
        if row_count > late_count:
            metadata_updates = {
                "stored": metadata.get("stored", 0) + row_count - late_count
            }
            if max_seq >= metadata.get("head", max_seq):
                metadata_updates |= {"head": max_seq, "now": now_micros}
            self.waiting.append(
                changes.where(~is_late).hint("rebalance"), batch_id, metadata_updates
            )

    def _due(self, buffered: DataFrame, now_micros: int) -> DataFrame:
        """Return changes up to the last one older than the reorder delay, stopping before the first one within it.

        `now_micros` is the commit time of the highest seq rather than the maximum commit time, which a single skewed
        clock would pin permanently. For the same reason, a change timestamped more than the reorder delay in the
        future does not block a release. It can still release earlier changes prematurely if it is last in a batch.
        """
        seq = F.col("seq")
        committed_at = F.col("committed_at")
        min_time, max_time = (
            F.timestamp_micros(F.lit(now_micros + sign * micros(self.allowance)))
            for sign in (-1, 1)
        )
        candidates = buffered.where(
            seq
            <= F.lit(
                buffered.where(committed_at <= min_time).agg(F.max(seq)).first()[0]
            )
        )
        min_recent_seq = (
            candidates.where((committed_at > min_time) & (committed_at <= max_time))
            .agg(F.min(seq))
            .first()[0]
        )
        return (
            candidates
            if min_recent_seq is None
            else candidates.where(seq < min_recent_seq)
        )

    def _ranges(self, changes: DataFrame) -> tuple[int, list[int]]:
        """Split `changes` into seq ranges and return the total row count and each range's inclusive end seq."""
        row_count, max_seq = changes.agg(F.count("*"), F.max("seq")).first()
        num_ranges = -(
            -row_count
            // int(self.spark.conf.get(RELEASE_ROWS_SETTING, str(DEFAULT_RELEASE_ROWS)))
        )
        if num_ranges <= 1:
            return row_count, [max_seq] * num_ranges
        split_points = changes.agg(
            F.percentile_approx("seq", [i / num_ranges for i in range(1, num_ranges)])
        ).first()[0]
        return row_count, sorted(
            {min(end_seq, max_seq) for end_seq in split_points} | {max_seq}
        )

    def _consume_ranges(self) -> None:
        metadata = self.waiting.notes()
        if not metadata.get("ends"):
            return
        stored = self.waiting.read()
        remaining = _filter_after_seq(stored, metadata["start"])
        for range_index, end_seq in enumerate(
            metadata["ends"], metadata.get("ranges", 0)
        ):
            self.consume(
                remaining.where(F.col("seq") <= end_seq),
                BatchId("release", range_index),
            )
            remaining = _filter_after_seq(stored, end_seq)
        metadata_updates = {"ends": [], "ranges": range_index + 1}
        remaining_count = metadata["stored"] - metadata["spent"]
        if remaining_count <= metadata["spent"] or self.waiting.partitions(
            _MAX_FOLDERS
        ):
            self.waiting.replace(
                remaining.hint("rebalance"),
                notes=metadata_updates | {"stored": remaining_count, "spent": 0},
            )
        else:
            self.waiting.annotate(metadata_updates)


def _filter_after_seq(changes: DataFrame, seq: int | None) -> DataFrame:
    return changes if seq is None else changes.where(F.col("seq") > seq)
