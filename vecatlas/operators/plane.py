"""Nearest positions in the plane for one block of points, in NumPy."""

from __future__ import annotations

import numpy as np

# Pairs of a probe and a position that are looked at together.
_MOST_PAIRS = 4_000_000
# Positions of the smallest boxes, about, and probes that go through the boxes together.
_LEAF = 8
_PROBES = 50_000
# Positions around a probe, for each one wanted, from which on they are a crowd.
_CROWD = 100
# Times that the plane is halved, across both sides, down to the finest grid.
_DEPTH = 24
# A cell and the eight around it.
_AROUND_X, _AROUND_Y = np.tile([-1, 0, 1], 3), np.repeat([-1, 0, 1], 3)


def distinct_positions(x: np.ndarray, y: np.ndarray, key: np.ndarray):
    """(x, y, smallest key, number of points) of the distinct positions, and each point's position."""
    order = np.lexsort((key, y, x))
    new = np.r_[True, (np.diff(x[order]) != 0) | (np.diff(y[order]) != 0)] if order.size else np.zeros(0, bool)
    first = order[new]
    which = np.empty(order.size, np.int64)
    which[order] = np.cumsum(new) - 1
    return x[first], y[first], key[first], np.bincount(which, minlength=first.size), which


def _interleaved(cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """One number for a cell of the finest grid, from the bits of both places in turn.

    In the order of these numbers, the positions of a cell are neighbours on every coarser grid too.
    """
    out = []
    for v in (cx, cy):
        v = v.astype(np.int64)
        for by, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                         (2, 0x3333333333333333), (1, 0x5555555555555555)):
            v = (v | v << by) & mask
        out.append(v)
    return out[0] | out[1] << 1


def _boxes(x: np.ndarray, y: np.ndarray, least: int):
    """Positions halved again and again across the longer side, down to boxes of ``least`` or a few more.

    Returns the order of the positions and, for every level, where its boxes
    start in that order and their bounds (x from, x to, y from, y to).
    """
    order, levels, boxes = np.arange(x.size), [], 1
    # Places in the order of x and of y: one whole number then sorts by box and position.
    rank_x, rank_y = np.empty((2, x.size), np.int64)
    rank_x[np.argsort(x, kind="stable")] = rank_y[np.argsort(y, kind="stable")] = order
    while True:
        start = np.arange(boxes + 1) * x.size // boxes
        px, py = x[order], y[order]
        bounds = [f.reduceat(v, start[:-1]) for v in (px, py) for f in (np.minimum, np.maximum)]
        levels.append((start, bounds))
        if x.size // (2 * boxes) < least:
            return order, levels
        wide = bounds[1] - bounds[0] >= bounds[3] - bounds[2]
        box = np.repeat(np.arange(boxes), np.diff(start))
        order = order[np.argsort(box * x.size + np.where(wide[box], rank_x[order], rank_y[order]))]
        boxes *= 2


def _by_boxes(px: np.ndarray, py: np.ndarray, x: np.ndarray, y: np.ndarray, key: np.ndarray, k: int, boxes: tuple):
    """:func:`nearest` for probes beside crowds.

    Every probe goes down a tree of boxes and leaves those that begin beyond the
    far corner of another one, since each box holds at least ``k`` positions. So
    the work for a probe doesn't grow with the crowd.
    """
    order, levels = boxes
    out = []
    for begin in range(0, px.size, _PROBES):
        qx, qy = px[begin:begin + _PROBES], py[begin:begin + _PROBES]
        probe, box = np.arange(qx.size), np.zeros(qx.size, np.int64)
        for level, (start, (x0, x1, y0, y1)) in enumerate(levels):
            if level:
                probe, box = np.repeat(probe, 2), np.repeat(2 * box, 2)
                box[1::2] += 1
            ax, ay = qx[probe], qy[probe]
            left, right, below, above = x0[box] - ax, ax - x1[box], y0[box] - ay, ay - y1[box]
            near = np.maximum(np.maximum(left, right), 0) ** 2 + np.maximum(np.maximum(below, above), 0) ** 2
            far = np.minimum(left, right) ** 2 + np.minimum(below, above) ** 2
            # The pairs stay in order of probes, and each probe keeps one box at least.
            first = np.searchsorted(probe, np.arange(qx.size))
            reach = np.minimum.reduceat(far, first) * (1 + 1e-9)
            kept = near <= reach[probe]
            probe, box = probe[kept], box[kept]
        sizes = np.diff(start)[box]
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(_MOST_PAIRS, sizes.sum(), _MOST_PAIRS))
        # All boxes of a probe are looked at together.
        cuts = np.unique(np.searchsorted(probe, probe[cuts]))
        for some, these, many in zip(*(np.split(v, cuts) for v in (probe, box, sizes)), strict=True):
            if not some.size:
                continue
            until = np.cumsum(many)
            found = order[np.arange(until[-1]) + np.repeat(start[these] - (until - many), many)]
            who = np.repeat(some, many)
            distance = np.sqrt((qx[who] - x[found]) ** 2 + (qy[who] - y[found]) ** 2)
            close = np.nonzero(distance <= np.sqrt(reach[who]) * (1 + 1e-9))[0]
            close = close[np.lexsort((key[found[close]], distance[close], who[close]))]
            rank = np.arange(close.size) - np.searchsorted(who[close], who[close])
            best = close[rank < k]
            out.append((begin + who[best], found[best], distance[best]))
    return tuple(np.concatenate(v) for v in zip(*out, strict=True))


def nearest(px: np.ndarray, py: np.ndarray, x: np.ndarray, y: np.ndarray, key: np.ndarray, k: int):
    """(probe, position, distance) of the ``k`` nearest positions of every probe, nearest first.

    Equal distances are in order of ``key``; with fewer than ``k`` positions,
    all are found. Positions are distinct and lie in a grid whose cells start so
    small that none is crowded and double in width until every probe has its
    answer within the 3 x 3 cells around it. Where these hold a crowd, as for
    probes far from a dense spot, a tree of boxes finds the answer.
    """
    out = [np.zeros((3, 0))]
    if not (px.size and x.size):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    x0, y0 = min(x.min(), px.min()), min(y.min(), py.min())
    size = max(x.max() - x0, y.max() - y0, px.max() - x0, py.max() - y0, 1e-9) * (1 + 1e-9)
    finest = size / (1 << _DEPTH)
    place = _interleaved((x - x0) // finest, (y - y0) // finest)
    order = np.argsort(place, kind="stable")
    place = place[order]
    # Positions that far apart in the order must lie in different cells, or a cell is crowded.
    most = 3 * k + 2
    closest = int((place[most:] ^ place[:-most]).min()) if place.size > most else 1 << 2 * _DEPTH
    depth = min(_DEPTH, _DEPTH - (closest.bit_length() - 1) // 2) if closest else _DEPTH
    fine_x, fine_y = ((p - p0) // finest for p, p0 in ((px, x0), (py, y0)))
    # Neighbouring probes look at the same positions.
    pending, boxes = np.argsort(_interleaved(fine_x, fine_y), kind="stable"), None
    fine_x, fine_y = fine_x.astype(np.int64), fine_y.astype(np.int64)
    while pending.size:
        up, cells = _DEPTH - depth, 1 << depth
        width = size / cells
        cx, cy = ((v[pending] >> up)[:, None] + step for v, step in ((fine_x, _AROUND_X), (fine_y, _AROUND_Y)))
        inside = (cx >= 0) & (cx < cells) & (cy >= 0) & (cy < cells)
        cell = _interleaved(np.where(inside, cx, 0), np.where(inside, cy, 0))
        start = np.searchsorted(place, cell << 2 * up)
        end = np.where(inside, np.searchsorted(place, (cell + 1) << 2 * up), start)
        count = (end - start).sum(1)
        done = count > _CROWD * k
        if done.any():
            boxes = boxes or _boxes(x, y, max(k, _LEAF))
            probe, found, distance = _by_boxes(px[pending[done]], py[pending[done]], x, y, key, k, boxes)
            out.append(np.stack([pending[done][probe], found, distance]))
        ready = np.nonzero(~done & ((count >= k) | (cells <= 1)))[0]
        cuts = np.searchsorted(np.cumsum(count[ready]), np.arange(0, count[ready].sum() + _MOST_PAIRS, _MOST_PAIRS))
        for part in np.split(ready, np.unique(cuts)):
            if not part.size:
                continue
            sizes = (end - start)[part].ravel()
            until = np.cumsum(sizes)
            found = order[np.arange(until[-1]) + np.repeat(start[part].ravel() - (until - sizes), sizes)]
            probe = np.repeat(np.arange(part.size), count[part])
            here = pending[part]
            distance = np.sqrt((px[here][probe] - x[found]) ** 2 + (py[here][probe] - y[found]) ** 2)
            # What is within a cell's width lies in the nine cells for certain.
            near = np.nonzero((distance <= width * (1 - 1e-6)) | (cells <= 1))[0]
            sure = (np.bincount(probe[near], minlength=part.size) >= k) | (cells <= 1)
            done[part[sure]] = True
            near = near[sure[probe[near]]]
            near = near[np.lexsort((key[found[near]], distance[near], probe[near]))]
            rank = np.arange(near.size) - np.searchsorted(probe[near], probe[near])
            best = near[rank < k]
            out.append(np.stack([here[probe[best]], found[best], distance[best]]))
        pending = pending[~done]
        depth -= 1
    probe, found, distance = np.concatenate(out, axis=1)
    order = np.argsort(probe, kind="stable")
    return probe[order].astype(np.int64), found[order].astype(np.int64), distance[order]


def kth_distance(x: np.ndarray, y: np.ndarray, k: int, of: np.ndarray | None = None, places: tuple | None = None) -> np.ndarray:
    """Distance from each point to its k-th nearest, itself and points at the same place included; NaN if there is none.

    With ``of``, only the points at these places are answered for; all points count as neighbours.
    ``places`` are the points' :func:`distinct_positions`, if they are found already.
    """
    ux, uy, key, many, which = places or distinct_positions(x, y, np.arange(x.size))
    asked, which = np.unique(which if of is None else which[of], return_inverse=True)
    probe, found, distance = nearest(ux[asked], uy[asked], ux, uy, key, k)
    start = np.searchsorted(probe, np.arange(asked.size + 1))
    passed = np.r_[0, np.cumsum(many[found])]
    at = np.searchsorted(passed, passed[start[:-1]] + k) - 1
    have = at < start[1:]
    out = np.full(asked.size, np.nan)
    out[have] = distance[at[have]]
    return out[which]
