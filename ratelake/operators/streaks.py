"""Runs of negative reviews, followed from micro-batch to micro-batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: A review by its first message; the unfinished negative run of a business; a streak as reported.
FIRST_MESSAGE = "review_id string, msg_id bigint, business_id string, stars int"
OPEN_RUN = "first bigint, second bigint, third bigint, last bigint, reviews bigint"
STREAK_ROW = ("business_id string, first_msg_id bigint, alert_msg_id bigint, last_msg_id bigint, reviews bigint, "
              "ended boolean, alerted boolean")
#: Stars up to this are negative, and so many negative reviews in a row make a streak.
NEGATIVE, STREAK = 2, 3


def extend_runs(run: tuple | None, ids: np.ndarray, negative: np.ndarray) -> tuple[list[tuple], tuple | None]:
    """Continue ``run`` with reviews in order: the runs that end, and the one still open.

    A run is the ids of its first, second and third review (null while there are fewer), that of its last, and its length.
    """
    ended, edges = [], np.flatnonzero(np.diff(negative)) + 1
    for part, bad in zip(np.split(ids, edges), negative[np.r_[0, edges]] if len(ids) else []):
        if bad:
            held = [i for i in run[:3] if i is not None] if run else []
            lead = (held + part[:3].tolist() + [None] * 3)[:3]
            run = (*lead, int(part[-1]), (run[4] if run else 0) + len(part))
        elif run:
            ended.append(run)
            run = None
    return ended, run


def streak_updates(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State function over the new reviews of one business: reports the streaks that they begin, extend or end."""
    parts = [(b["msg_id"].to_numpy(), b["stars"].to_numpy() <= NEGATIVE) for b in batches]
    ids, negative = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(ids)
    before = tuple(state.get) if state.exists else None
    ended, run = extend_runs(before, ids[order], negative[order])
    if run:
        state.update(run)
    elif before:
        state.remove()
    told = before[0] if before and before[4] >= STREAK else None
    rows = [(key[0], r[0], r[2], r[3], r[4], done, r[0] != told) for r, done in [*((r, True) for r in ended), (run, False)]
            if r and r[4] >= STREAK]
    yield pd.DataFrame(rows, columns=["business_id", "first_msg_id", "alert_msg_id", "last_msg_id", "reviews", "ended", "alerted"])
