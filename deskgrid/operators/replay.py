"""Requests for room time decided in order, where accepted time can be taken up later and freed again.

An accepted request holds its time from one moment to another: from the
request itself or a later approval, until a cancellation, if any. A request
fails if an accepted one holds time that overlaps it at that moment.

As in ``operators.admission``, each room's time is cut into cells that are
swept on their own, and what a cell can't say for sure stays open for
another round. So a busy room is spread over many tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from deskgrid.operators.admission import ACCEPT, CELL, FAILED, OPEN, TAKEN, in_rounds
from deskgrid.session import ensure_checkpoint_dir, ship_by_value

# Moments without a time come last; NEVER stands for what doesn't happen.
LAST, NEVER = 1 << 62, (1 << 63) - 1
# At one moment requests come first, then approvals, then cancellations, each by request_id.
ASK, APPROVE, CANCEL = range(3)

ship_by_value(sys.modules[__name__])


def _events(cell: pd.DataFrame) -> list[tuple[int, int]]:
    """``(kind, row)`` of all that happens in a cell, in order."""
    ids, found = cell["request_id"].to_numpy(), []
    for kind, name in ((ASK, "asked"), (APPROVE, "approved"), (CANCEL, "cancelled")):
        at = cell[name].to_numpy()
        rows = np.flatnonzero(at != NEVER)
        found.append(np.stack([ids[rows], np.full(len(rows), kind), at[rows], rows]))
    found = np.concatenate(found, axis=1)
    return found[1::2, np.lexsort(found[:3])].T.tolist()


def _replay_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Add ``decision``, which is OPEN while an earlier request that isn't settled yet is in the way."""
    times = np.unique(cell[["s", "e"]].to_numpy())
    spans = [slice(*ends) for ends in zip(*(np.searchsorted(times, cell[c]).tolist() for c in ("s", "e")), strict=True)]
    known, inside, earlier, at_once = (cell[c].tolist() for c in ("known", "inside", "accepted", "at_once"))
    # How many hold each stretch between two times: requests accepted for sure, and others.
    settled, waiting = np.zeros(len(times), np.int32), np.zeros(len(times), np.int32)
    holds, decisions = [None] * len(cell), [OPEN] * len(cell)
    for kind, row in _events(cell):
        span = spans[row]
        if kind == ASK:
            if earlier[row]:
                decision = ACCEPT
            elif settled[span].any():
                decision = TAKEN
            elif waiting[span].any():
                decision = OPEN
            else:
                decision = ACCEPT if known[row] else FAILED
            decisions[row] = decision
            if known[row] and decision != TAKEN:
                holds[row] = settled if earlier[row] or (inside[row] and decision == ACCEPT) else waiting
        if holds[row] is not None and (kind != ASK or at_once[row]):
            holds[row][span] += -1 if kind == CANCEL else 1
    return cell.assign(decision=decisions)


def _replay_cells(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay each cell of a group on its own."""
    cells = [_replay_cell(cell) for _, cell in pdf.groupby(["room_id", "cell"], sort=False)]
    names = ["request_id", "room_id", "s", "e", "known", "at_once", "asked", "approved", "cancelled", "accepted", "inside", "decision"]
    return pd.concat(cells)[names]


def replay_in_order(requests: DataFrame, size: int = CELL) -> DataFrame:
    """``(request_id, decision)`` for requests of rooms that can be booked, where ``s < e``.

    ``requests`` has ``request_id, room_id, s, e, known, at_once, asked,
    approved, cancelled``. If accepted, it holds its time from when it was
    ``asked`` if ``at_once``, else from when it is ``approved``, until it is
    ``cancelled``. These are longs, LAST where the time is unknown and NEVER
    for what doesn't happen; ``approved`` is NEVER with ``at_once``, and only
    what holds its time can be ``cancelled``. ``size`` is the number of
    requests that start in one cell; it never changes the result.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    columns = ["request_id", "room_id", "s", "e", "known", "at_once", "asked", "approved", "cancelled"]
    return in_rounds(requests.select(columns).checkpoint(), _replay_cells, size)
