"""Plain-Python statement of the burst rule, row by row, used to check the Spark version."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict


def burst_model(rows, days=7, tie_key=lambda r: r[0]):
    """rows: (consultation_id, profile_id, date, key). Returns the set of flagged consultation ids.

    Rows are ordered by date (NULL first), ties by ``tie_key``. d1/d2 are the dates one
    and two rows back. Hits add date and d1 to the profile's anchors; the third row of a
    key on an anchor date is the pivot; rows of the key on the pivot's date, d1 or d2
    are flagged. NULL profiles and dates are never flagged.
    """
    by_key = defaultdict(list)
    for r in rows:
        if r[1] is None:
            continue
        by_key[(r[1], r[3])].append(r)
    lowest = dt.date.min
    lagged = {}
    anchors = defaultdict(set)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[2] is not None, r[2] or lowest, tie_key(r)))
        out = []
        for i, r in enumerate(rs):
            d1 = rs[i - 1][2] if i >= 1 else None
            d2 = rs[i - 2][2] if i >= 2 else None
            out.append((r, d1, d2))
            if d2 is not None and r[2] is not None and (r[2] - d2).days <= days:
                anchors[k[0]].add(r[2])
                if d1 is not None:
                    anchors[k[0]].add(d1)
        lagged[k] = out
    flagged = set()
    for k, out in lagged.items():
        anchored = [t for t in out if t[0][2] is not None and t[0][2] in anchors[k[0]]]
        if len(anchored) < 3:
            continue
        pr, pd1, pd2 = anchored[2]
        dates = {x for x in (pr[2], pd1, pd2) if x is not None}
        for r, _, _ in out:
            if r[2] is not None and r[2] in dates:
                flagged.add(r[0])
    return flagged
