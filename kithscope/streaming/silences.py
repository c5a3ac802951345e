"""Track changes to users' inactivity gaps as their actions arrive, possibly out of order."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ENDED: an inactivity gap closed at `returned_at`. WITHDRAWN: late data invalidated a closed gap.
# BEGUN: a user has a new latest action. BROKEN: their previous latest action was superseded.
CHANGES = ENDED, WITHDRAWN, BEGUN, BROKEN = range(4)

_OUTPUT_COLUMNS = pd.Index(["by_who", "silent_since", "returned_at", "change"])


def track_inactivity_changes(activity: DataFrame, gap: int) -> DataFrame:
    """Return a stream of (by_who, silent_since, returned_at, change) for inactivity gaps longer than `gap` ticks.

    The state holds the start and end time of each of a user's sessions. Actions are pre-aggregated into
    time spans before the shuffle, so high-volume users such as bots contribute few rows.
    """
    actions = activity.select("by_who", "action_time").dropna()
    spans = actions.mapInArrow(
        partial(_aggregate_activity_spans, gap),
        "by_who bigint, first bigint, last bigint",
    )

    def update_state(key, batches, state):
        return _update_user_state(gap, key[0], batches, state)

    changes = spans.groupBy("by_who").applyInPandasWithState(
        update_state,
        ", ".join(f"{name} bigint" for name in _OUTPUT_COLUMNS),
        "firsts array<bigint>, lasts array<bigint>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changes.withColumn(
        "returned_at", when(col("change") == ENDED, col("returned_at"))
    )


def _aggregate_activity_spans(
    gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each user's min and max action time per bucket of `gap` + 1 ticks, which is too short to contain an inactivity gap."""
    for batch in batches:
        bucketed = pa.table(batch).append_column(
            "slot", [batch["action_time"].to_numpy() // (gap + 1)]
        )
        min_max_aggs = [("action_time", "min"), ("action_time", "max")]
        spans = bucketed.group_by(["by_who", "slot"], use_threads=False).aggregate(
            min_max_aggs
        )
        yield from spans.drop_columns("slot").rename_columns(
            ["by_who", "first", "last"]
        ).to_batches()


def _update_user_state(
    gap: int, user_id: int, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_starts, old_ends = state.get if state.exists else ([], [])
    starts, ends = old_starts, old_ends
    for spans in batches:
        sorted_spans = sorted(
            [*zip(starts, ends), *map(tuple, spans.to_numpy()[:, 1:].tolist())]
        )
        starts = []
        ends = []
        for start, end in sorted_spans:
            if ends and start - ends[-1] <= gap:
                ends[-1] = max(ends[-1], end)
            else:
                starts.append(start)
                ends.append(end)
    state.update((starts, ends))

    old_gaps = dict(zip(old_ends, old_starts[1:]))
    new_gaps = dict(zip(ends, starts[1:]))
    changes = [
        (user_id, since, until, ENDED)
        for since, until in new_gaps.items() - old_gaps.items()
    ]
    changes += [
        (user_id, since, 0, WITHDRAWN) for since in old_gaps.keys() - new_gaps.keys()
    ]
    if ends[-1:] != old_ends[-1:]:
        changes += [
            (user_id, ends[-1], 0, BEGUN),
            *((user_id, since, 0, BROKEN) for since in old_ends[-1:]),
        ]
    if changes:
        # Use object dtype because Spark pads these rows with nulls, which would upcast integer columns to float.
        yield pd.DataFrame(
            np.array(changes, object), columns=_OUTPUT_COLUMNS, dtype=object
        )
