"""Per-station streaming state, persisted between micro-batches.

A stateful operator keyed by station would send all of a batch's messages for a hot station through
a single Python task. Instead, each batch is an ordinary DataFrame scanned in blocks, and the state
is a table with one row per station, which is prepended to that station's messages in the scan.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizzle.operators.columns import union_by_name
from mizzle.operators.grid import STATION
from mizzle.operators.messages import ARRIVAL_ORDER
from mizzle.operators.ordered import Fold, Ordered, max_before
from mizzle.sources.folders import Folder
from mizzle.sources.stores import AppendOnlyTable, VersionedTable

log = logging.getLogger(__name__)

_LAST_ARRIVAL = "last_arrival"


class StationStateStore:
    """Running aggregates (folds) over each station's messages in arrival order, across batches."""

    def __init__(
        self,
        folder: Folder,
        folds: Mapping[str, Fold],
        initial: Callable[[], DataFrame] | None = None,
    ) -> None:
        """``initial`` returns the value of each fold per station before the first message."""
        self._states = VersionedTable(folder)
        self._out_of_order = AppendOnlyTable(folder / "out_of_order")
        self._folds = folds
        self._initial = initial

    def scan(self, readings: DataFrame, batch_no: int) -> DataFrame:
        """Add a column for each fold to a batch and save the updated state.

        State is versioned per batch, so a replayed batch reads the same state as its first
        attempt. Late messages, whose arrival time precedes that of messages in an earlier batch,
        are treated as arriving after them. A warning is logged, and the affected stations are
        recorded in the store's ``out_of_order`` table.
        """
        state_folds = {
            **self._folds,
            _LAST_ARRIVAL: max_before(F.struct(*ARRIVAL_ORDER)),
        }
        values = readings.withColumns(
            {name: fold.value for name, fold in state_folds.items()}
        )
        state_folds = {name: fold.reading(name) for name, fold in state_folds.items()}
        previous_state = self._state_before(batch_no)
        # State rows have null arrival columns, so they sort before the messages.
        ordered = Ordered.by_range(
            union_by_name(values, *previous_state), STATION, ARRIVAL_ORDER
        )
        if not self._states.location(batch_no).exists():
            if batch_no > 1:
                self._report_disorder(ordered.rows, batch_no)
            self._states.write(ordered.summarise(state_folds), batch_no)
        scan_input = replace(ordered, rows=ordered.rows.drop(_LAST_ARRIVAL))
        scanned = scan_input.scan({name: state_folds[name] for name in self._folds})
        return scanned.filter(F.col("message_id").isNotNull())

    def _report_disorder(self, df: DataFrame, batch_no: int) -> None:
        is_state = F.col("message_id").isNull()
        arrival = F.col(_LAST_ARRIVAL)
        arrival_bounds = df.groupBy(*STATION).agg(
            F.min(F.when(~is_state, arrival)).alias("first_in_batch"),
            F.max(F.when(is_state, arrival)).alias("last_handled"),
        )
        out_of_order = arrival_bounds.filter(
            F.col("first_in_batch") < F.col("last_handled")
        )
        if n_stations := out_of_order.count():
            log.warning(
                "batch %s is out of arrival order for %s stations", batch_no, n_stations
            )
            self._out_of_order.append(out_of_order, batch_no)

    def _state_before(self, batch_no: int) -> list[DataFrame]:
        if batch_no > 1:
            return [self._states.read(batch_no - 1)]
        return [self._initial()] if self._initial else []
