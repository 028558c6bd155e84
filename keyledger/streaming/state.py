"""Per-key state functions for ``applyInPandasWithState``.

Within a micro-batch a key's rows may come in several pandas frames and in
any order.  The record order is ``__ts`` (microseconds of the timestamp), then
partition, then offset.  Every function keeps a row or two of each frame.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

ORDER = ["__ts", "partition", "offset"]


CURRENT_GROUP_STATE = "group string, last_ts long, last_partition int, last_offset long"
GROUP_DELTA_OUTPUT = "delta_group string, delta int"


def regroup_deltas_state(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep a key's current group; emit what its new updates change in the size of each group.

    Every group named by an update is emitted, with 0 if the key does not end up
    in it or was there before, so groups that are only passed through, or only
    named by a late update, are known too.  Frames are taken one at a time and
    only the latest row is kept.  Expects columns ``__ts, partition, offset, group``.
    """
    before, last = None, None
    if state.exists:
        before, *position = state.get
        last = tuple(position)
    current, deltas = before, {}
    for pdf in frames:
        if pdf.empty:
            continue
        deltas.update(dict.fromkeys(pdf["group"], 0))
        row = pdf.sort_values(ORDER, kind="stable").iloc[-1]
        order = tuple(int(row[c]) for c in ORDER)
        if last is None or order > last:
            current, last = row["group"], order
    if last is not None:
        state.update((current, *last))
    if current != before:
        deltas[current] += 1
        if before is not None:
            deltas[before] = deltas.get(before, 0) - 1
    yield pd.DataFrame(list(deltas.items()), columns=["delta_group", "delta"])


FIRST_SEEN_STATE = "seen boolean"
FIRST_SEEN_OUTPUT = "key string, first_partition int, first_offset long, first_timestamp timestamp"


def first_seen_state(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit a key once, with its earliest record of the first batch that has it; never retract.

    Only the earliest row of each incoming frame is kept, so a hot key's batch
    is never gathered in one place.
    """
    if state.exists:
        for _ in frames:
            pass
        yield pd.DataFrame(columns=["key", "first_partition", "first_offset", "first_timestamp"])
        return
    first, first_order = None, None
    for pdf in frames:
        if pdf.empty:
            continue
        row = pdf.sort_values(ORDER, kind="stable").iloc[0]
        order = tuple(int(row[c]) for c in ORDER)
        if first_order is None or order < first_order:
            first, first_order = row, order
    state.update((True,))
    yield pd.DataFrame([{"key": key[0], "first_partition": first["partition"], "first_offset": first["offset"],
                         "first_timestamp": first["timestamp"]}])


ONCE_STATE = "seen int"
ONCE_OUTPUT = "key string, partition int, offset long, in_result boolean"


def seen_once_changes_state(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """A key enters the seen-once table at its first record and leaves at its second to arrive.

    A record counts whatever its time, so a late one removes the key as well.
    Frames are taken one at a time and at most two rows are kept.
    """
    seen = state.get[0] if state.exists else 0
    first = pd.DataFrame(columns=[*ORDER])
    for pdf in frames:
        if seen < 2 and not pdf.empty:
            rows = pdf[ORDER] if first.empty else pd.concat([first, pdf[ORDER]])
            first = rows.sort_values(ORDER, kind="stable").head(2 - seen)
    state.update((seen + len(first),))
    yield pd.DataFrame([(key[0], int(part), int(off), seen + i == 0)
                        for i, (part, off) in enumerate(zip(first["partition"], first["offset"]))],
                       columns=["key", "partition", "offset", "in_result"])
