"""Metric trees from an anchors hierarchy, and nearest-entry assignment that settles whole balls at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: A group of points of up to this size is not divided further.
LEAF = 128


class MetricTree(NamedTuple):
    """Balls around integer points. Node ``i`` holds ``points[low[i]:high[i]]``; ``left[i]`` and ``right[i]`` are -1 for a leaf.

    ``rows`` gives each point's place in the array that the tree was built from; node 0 is the root.
    """

    rows: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def anchors(points: np.ndarray, most: int) -> np.ndarray:
    """Deal points to up to ``most`` anchors, each point to its nearest.

    The next anchor is always the point farthest from its own. It can only take over points that lie farther from
    their anchor than half the way from that anchor to the new one; the others are not looked at.
    """
    owner = np.zeros(len(points), dtype=np.int64)
    own = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    chosen = [0]
    while len(chosen) < most and own[new := int(np.argmax(own))] > 0:
        apart = np.sqrt(((points[chosen] - points[new]) ** 2).sum(axis=1))
        maybe = np.flatnonzero(2 * own >= apart[owner])
        distance = np.sqrt(((points[maybe] - points[new]) ** 2).sum(axis=1))
        taken = distance < own[maybe]
        owner[maybe[taken]], own[maybe[taken]] = len(chosen), distance[taken]
        chosen.append(new)
    return owner


def _merged(groups: list, points: np.ndarray, members: list[np.ndarray]):
    """One tree over all groups: again and again, the two whose common ball is smallest are joined."""
    centres = np.stack([points[m].mean(axis=0) for m in members])
    radii = np.array([np.sqrt(((points[m] - c) ** 2).sum(axis=1).max()) for m, c in zip(members, centres)])
    weights = np.array([float(len(m)) for m in members])

    def common(i: int) -> np.ndarray:
        apart = np.sqrt(((centres - centres[i]) ** 2).sum(axis=1))
        ball = np.maximum((apart + radii + radii[i]) / 2, np.maximum(radii, radii[i]))
        ball[gone] = np.inf
        ball[i] = np.inf
        return ball

    gone = np.zeros(len(groups), dtype=bool)
    sizes = np.stack([common(i) for i in range(len(groups))])
    for _ in range(len(groups) - 1):
        a, b = divmod(int(np.argmin(sizes)), len(groups))
        groups[a] = (groups[a], groups[b])
        radii[a] = sizes[a, b]
        centres[a] = (centres[a] * weights[a] + centres[b] * weights[b]) / (weights[a] + weights[b])
        weights[a] += weights[b]
        gone[b] = True
        sizes[b], sizes[:, b] = np.inf, np.inf
        sizes[a] = sizes[:, a] = common(a)
    return groups[a] if len(groups) > 1 else groups[0]


def _divide(points: np.ndarray, rows: np.ndarray):
    """Nested pairs of groups of rows: anchors in the middle, joined upwards, divided again downwards."""
    if len(rows) <= LEAF:
        return rows
    owner = anchors(points[rows], int(np.sqrt(len(rows))))
    order = np.argsort(owner, kind="stable")
    members = np.split(rows[order], np.flatnonzero(np.diff(owner[order])) + 1)
    if len(members) == 1:
        return rows
    return _merged([_divide(points, m) for m in members], points, members)


def build_tree(points: np.ndarray) -> MetricTree:
    """Tree over the rows of an integer matrix with at least one row."""
    real = points.astype(np.float64)
    low, high, left, right, rows = [], [], [], [], []
    waiting, at = [(_divide(real, np.arange(len(points))), -1, left)], 0
    while waiting:
        group, parent, side = waiting.pop()
        node = len(low)
        if parent >= 0:
            side[parent] = node
        low.append(at)
        left.append(-1)
        right.append(-1)
        high.append(-1)
        if isinstance(group, tuple):
            waiting += [(group[1], node, right), (group[0], node, left)]
        else:
            rows.append(group)
            at += len(group)
            high[node] = at
    for node in range(len(low) - 1, -1, -1):
        if right[node] >= 0:
            high[node] = high[right[node]]
    order = np.concatenate(rows)
    placed = points[order].astype(np.int64)
    total = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(placed, axis=0)])
    first, last = np.array(low), np.array(high)
    sums = total[last] - total[first]
    centres = sums / (last - first)[:, None]
    radii = np.array([np.sqrt(((placed[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(low, high, centres)])
    return MetricTree(order.astype(np.int32), placed.astype(np.int32), first, last, np.array(left), np.array(right), sums, centres, radii)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    counts = high - low
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + counts, counts)


def nearest_entries(tree: MetricTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point, ties to the lower index, as owned balls and single points.

    Returns nodes and the entry that owns each, then points (places in ``tree.points``) and the entry of each. A ball
    inherits the entries that its parent could not rule out. An entry goes when another one is nearer to every point the
    ball can hold; a ball with one entry left is settled without a look at its points. Points are compared in whole numbers,
    and rounding can only keep an entry that might have gone.
    """
    real = entries.astype(np.float64)
    between = np.sqrt(((real[:, None] - real[None]) ** 2).sum(axis=2))
    nodes, left_in = np.zeros(1, np.int64), np.ones((1, len(entries)), dtype=bool)
    owned, owners, places, chosen = [], [], [], []
    while len(nodes):
        centre, radius = tree.centres[nodes], tree.radii[nodes]
        apart = ((centre[:, None] - real[None]) ** 2).sum(axis=2)
        best = np.where(left_in, apart, np.inf).argmin(axis=1)
        slack = 1e-9 * (1 + (centre ** 2).sum(axis=1) + (real ** 2).sum(axis=1).max() + radius ** 2)
        least = apart - apart[np.arange(len(nodes)), best][:, None] - 2 * radius[:, None] * between[best]
        left_in &= ~(least > slack[:, None])
        single = left_in.sum(axis=1) == 1
        owned.append(nodes[single])
        owners.append(best[single])
        leaf = ~single & (tree.left[nodes] < 0)
        if leaf.any():
            low, high = tree.low[nodes[leaf]], tree.high[nodes[leaf]]
            at = _ranges(low, high)
            distance = ((tree.points[at].astype(np.int64)[:, None] - entries[None]) ** 2).sum(axis=2)
            distance[~np.repeat(left_in[leaf], high - low, axis=0)] = np.iinfo(np.int64).max
            places.append(at)
            chosen.append(distance.argmin(axis=1))
        inner = ~single & ~leaf
        nodes = np.concatenate([tree.left[nodes[inner]], tree.right[nodes[inner]]])
        left_in = np.concatenate([left_in[inner]] * 2)
    none = [np.empty(0, np.int64)]
    return tuple(np.concatenate(x or none) for x in (owned, owners, places, chosen))


def entry_totals(tree: MetricTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry, from the sums that owned balls keep."""
    nodes, owners, places, chosen = nearest_entries(tree, entries)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    np.add.at(sums, owners, tree.sums[nodes])
    np.add.at(counts, owners, tree.high[nodes] - tree.low[nodes])
    np.add.at(sums, chosen, tree.points[places])
    return sums, counts + np.bincount(chosen, minlength=len(entries))


def entry_codes(tree: MetricTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every row that the tree was built from, and its squared distance."""
    nodes, owners, places, chosen = nearest_entries(tree, entries)
    found = np.empty(len(tree.points), np.int64)
    low, high = tree.low[nodes], tree.high[nodes]
    found[_ranges(low, high)] = np.repeat(owners, high - low)
    found[places] = chosen
    codes, errors = np.empty_like(found), np.empty_like(found)
    codes[tree.rows] = found
    errors[tree.rows] = ((tree.points.astype(np.int64) - entries[found]) ** 2).sum(axis=1)
    return codes, errors
