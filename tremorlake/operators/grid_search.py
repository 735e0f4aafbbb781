"""Travel-time grid searches on arrays: many events at once, all nodes of each.

Each function takes picks that the grid can use as columns x, y (km from the epicentre) and t
(seconds after the catalog origin time), and fits predicted to observed arrivals at every node.
An event's origin time is free: residuals count from their mean, so a time by which all of an
event's arrivals are late changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.event_batches import map_events

# Misfits are compared after quantising to 1e-6 s^2, so that rounding noise cannot
# decide a mathematical tie; 0.499 keeps round decimal misfits off the boundary.
MISFIT_QUANTUM = 1e6
MISFIT_OFFSET = 0.499
#: Numbers that a task holds at once for each matrix of picks and nodes; they fit into a processor's cache.
MATRIX_VALUES = 1 << 15
S_SLOWER = 3**0.5


def event_slices(starts: np.ndarray, rows: int, nodes: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut events into runs whose matrices stay small: first and last event, first and last row."""
    ends, first = np.append(starts[1:], rows), 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + MATRIX_VALUES // nodes, "right"))
        last = max(last, first + 1)
        yield first, last, int(starts[first]), int(ends[last - 1])
        first = last


def misfits(residuals: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean residual per event and node, and the sum of squares around it.

    `residuals` has a row per pick and a column per node; events begin at rows `starts`. Afterwards
    it holds the distances from the means.
    """
    counts = np.diff(np.append(starts, len(residuals)))
    mean = np.add.reduceat(residuals, starts) / counts[:, None]
    residuals -= np.repeat(mean, counts, axis=0)
    return mean, np.add.reduceat(residuals * residuals, starts)


def quantised(misfit: np.ndarray) -> np.ndarray:
    """Misfits in whole quanta. Of equal ones, argmin finds the lowest node."""
    return np.floor(misfit * MISFIT_QUANTUM + MISFIT_OFFSET)


def columns_of(table: pa.Table, names: str) -> list[np.ndarray]:
    return [table[c].to_numpy() for c in names.split()]


def distances(x: np.ndarray, y: np.ndarray, gx: np.ndarray, gy: np.ndarray) -> np.ndarray:
    """Km from each place to all nodes of a square grid, x varying fastest. Squares are worked out once per row and column."""
    side = math.isqrt(len(gx))
    far, north = gx[:side] - x[:, None], gy[::side] - y[:, None]
    squares = ((north * north)[:, :, None] + (far * far)[:, None, :]).reshape(len(x), -1)
    return np.sqrt(squares, out=squares)


def best_nodes(picks: DataFrame, gx: np.ndarray, gy: np.ndarray, velocity: float, origin: str, dealt: bool = False) -> DataFrame:
    """Per event the node of least misfit and the number of usable picks n.

    `picks` also has lat0 and lon0. A pick without x, y or t only marks its event; an event of such
    picks takes node 0. With origin "sum", arrivals are shifted by the sum of residuals, not their mean.
    `dealt` is as in map_events.
    """

    def search(table: pa.Table, starts: np.ndarray) -> pa.Table:
        x, y, t = columns_of(table, "x y t")
        used = np.isfinite(x) & np.isfinite(y) & np.isfinite(t)
        counts = np.add.reduceat(used.astype(np.int64), starts)
        full = np.flatnonzero(counts)
        nodes = np.zeros(len(starts), np.int32)
        x, y, t = x[used], y[used], t[used]
        begins = np.cumsum(counts)[full] - counts[full]
        for a, b, i, j in event_slices(begins, len(t), len(gx)):
            residuals = t[i:j, None] - distances(x[i:j], y[i:j], gx, gy) / velocity
            mean, misfit = misfits(residuals, begins[a:b] - i)
            if origin == "sum":
                n = counts[full[a:b], None]
                misfit = misfit + n * (n - 1) ** 2 * mean * mean
            nodes[full[a:b]] = quantised(misfit).argmin(axis=1)
        first = pa.array(starts)
        return pa.table([*(table[c].take(first) for c in ("event_id", "lat0", "lon0")), pa.array(nodes), pa.array(counts)], ["event_id", "lat0", "lon0", "node", "n"])

    return map_events(picks, search, "event_id long, lat0 double, lon0 double, node int, n long", dealt)


def station_lateness(picks: DataFrame, gx: np.ndarray, gy: np.ndarray, velocity: float, dealt: bool = False) -> DataFrame:
    """Per station code: the mean residual of its picks, each at its event's best node.

    `picks` also has station, and x, y and t in every row. `dealt` is as in map_events. Residuals add up
    within tasks, so no pick leaves them.
    """

    def search(table: pa.Table, starts: np.ndarray) -> pa.Table:
        x, y, t = columns_of(table, "x y t")
        late = np.zeros(len(t))
        for a, b, i, j in event_slices(starts, len(t), len(gx)):
            residuals = t[i:j, None] - distances(x[i:j], y[i:j], gx, gy) / velocity
            node = quantised(misfits(residuals, starts[a:b] - i)[1]).argmin(axis=1)
            late[i:j] = residuals[np.arange(j - i), np.repeat(node, np.diff(np.append(starts[a:b], j)))]
        stations = table["station"].combine_chunks().dictionary_encode()
        code = stations.indices.to_numpy()
        return pa.table([stations.dictionary, pa.array(np.bincount(code)), pa.array(np.bincount(code, late))], ["station", "n_picks", "late"])

    sums = map_events(picks, search, "station string, n_picks long, late double", dealt)
    return sums.groupBy("station").agg((F.sum("late") / F.sum("n_picks")).alias("mean_residual"))


def node_misfits(picks: DataFrame, gx: np.ndarray, gy: np.ndarray, velocity: float, origin: str) -> DataFrame:
    """Origin shift and squared misfit of every event at every node."""

    def search(table: pa.Table, starts: np.ndarray) -> pa.Table:
        x, y, t = columns_of(table, "x y t")
        ids, sizes, parts = table["event_id"].to_numpy(), np.diff(np.append(starts, len(t))), []
        for a, b, i, j in event_slices(starts, len(t), len(gx)):
            shift, misfit = misfits(t[i:j, None] - distances(x[i:j], y[i:j], gx, gy) / velocity, starts[a:b] - i)
            n = sizes[a:b, None]
            if origin == "sum":
                shift, misfit = n * shift, misfit + n * (n - 1) ** 2 * shift * shift
            each = lambda v: np.tile(v.astype(np.int32), b - a)
            columns = [np.repeat(ids[starts[a:b]], len(gx)), each(np.arange(len(gx))), each(gx), each(gy), np.repeat(n, len(gx)), shift.ravel(), misfit.ravel()]
            parts.append(pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["event_id", "node", "gx", "gy", "n_picks", "origin_shift", "misfit"]))
        return pa.Table.from_batches(parts)

    return map_events(picks, search, "event_id long, node int, gx int, gy int, n_picks long, origin_shift double, misfit double")


def wave_speed_misfits(picks: DataFrame, gx: np.ndarray, gy: np.ndarray, speeds: list[float]) -> DataFrame:
    """Per wave speed: events, picks, and the sum of the events' misfits, each at its best node.

    With residuals t - d / v around their mean, an event's misfit is TT - 2 TD / v + DD / v^2, so
    the distances d to all nodes are worked out once for all speeds.
    """
    speeds = np.array(speeds, float)

    def search(table: pa.Table, starts: np.ndarray) -> pa.Table:
        x, y, t = columns_of(table, "x y t")
        total = np.zeros(len(speeds))
        for a, b, i, j in event_slices(starts, len(t), len(gx)):
            begins, sizes = starts[a:b] - i, np.diff(np.append(starts[a:b], j))
            around = lambda v: v - np.repeat(np.add.reduceat(v, begins) / sizes[:, None], sizes, axis=0)
            late, far = around(t[i:j, None]), around(distances(x[i:j], y[i:j], gx, gy))
            tt, td, dd = (np.add.reduceat(v, begins) for v in (late * late, late * far, far * far))
            for k, speed in enumerate(speeds):
                total[k] += np.maximum(0, tt - 2 * td / speed + dd / speed**2).min(axis=1).sum()
        count = lambda n: pa.array(np.full(len(speeds), n))
        return pa.table([pa.array(speeds), count(len(starts)), count(len(t)), pa.array(total)], ["speed", "n_events", "n_picks", "misfit"])

    found = map_events(picks, search, "speed double, n_events long, n_picks long, misfit double")
    return found.groupBy("speed").agg(*[F.sum(c).alias(c) for c in ("n_events", "n_picks", "misfit")])


def shifts_without_each_pick(picks: DataFrame, gx: np.ndarray, gy: np.ndarray, velocity: float, least_picks: int) -> DataFrame:
    """How far an event's best node moves when each of its picks in turn is left out.

    Events with fewer than `least_picks` are absent. `station` is the code whose pick moves the node
    most; ties go to the least code.
    """

    def search(table: pa.Table, starts: np.ndarray) -> pa.Table:
        counts = np.diff(np.append(starts, table.num_rows))
        table = table.filter(pa.array(np.repeat(counts >= least_picks, counts)))
        counts = counts[counts >= least_picks]
        starts = np.cumsum(counts) - counts
        x, y, t = columns_of(table, "x y t")
        moved = np.zeros(len(t))
        for a, b, i, j in event_slices(starts, len(t), len(gx)):
            begins, size = starts[a:b] - i, counts[a:b]
            residuals = t[i:j, None] - distances(x[i:j], y[i:j], gx, gy) / velocity
            misfit = misfits(residuals, begins)[1]
            n = np.repeat(size, size)[:, None]
            # Leaving out a pick at distance a from the mean of n lowers the sum of squares by a^2 n / (n - 1).
            without = np.repeat(misfit, size, axis=0) - residuals * residuals * (n / (n - 1))
            node, whole = quantised(without).argmin(axis=1), np.repeat(quantised(misfit).argmin(axis=1), size)
            moved[i:j] = np.hypot(gx[node] - gx[whole], gy[node] - gy[whole])
        event = np.repeat(np.arange(len(starts)), counts)
        # Codes in byte order, as numbers; Arrow sorts texts by their bytes.
        stations = table["station"].combine_chunks()
        code = pc.rank(stations, tiebreaker="min").to_numpy()
        first = np.lexsort((code, -moved, event))[starts]
        mean = np.add.reduceat(moved, starts) / counts if len(starts) else np.zeros(0)
        columns = [table["event_id"].take(pa.array(starts)), pa.array(counts), pa.array(moved[first]), pa.array(mean), stations.take(pa.array(first))]
        return pa.table(columns, ["event_id", "n_picks", "max_shift_km", "mean_shift_km", "station"])

    return map_events(picks, search, "event_id long, n_picks long, max_shift_km double, mean_shift_km double, station string")


def best_node_in_depth(flat: np.ndarray, deep: np.ndarray, t: np.ndarray, weights: np.ndarray) -> tuple[int, float]:
    """One event's node of least weighted misfit, and that misfit.

    `flat` and `deep` hold the squares of the seconds that a wave takes to each pick's station, along
    the surface (a column per node) and down (a column per depth).
    """
    total = weights.sum()
    t = t - weights @ t / total
    seconds = (deep[:, :, None] + flat[:, None, :]).reshape(len(t), -1)
    np.sqrt(seconds, out=seconds)
    # The sum of w (t - s - m)^2, multiplied out: only two products need the times s to all nodes.
    mean, cross = np.stack([weights, weights * t]) @ seconds
    squares = ((weights @ deep)[:, None] + weights @ flat).ravel()
    rough = weights @ (t * t) - 2 * cross + squares - mean * mean / total
    # Multiplied out, large terms cancel; so nodes that may be the best are worked out again as they stand.
    doubt = 2 / MISFIT_QUANTUM + 1e-12 * (squares.max() + weights @ (t * t))
    close = np.flatnonzero(rough <= rough.min() + doubt)
    residuals = t[:, None] - seconds[:, close]
    apart = residuals - weights @ residuals / total
    misfit = weights @ (apart * apart)
    best = quantised(misfit).argmin()
    return int(close[best]), float(misfit[best])


def best_nodes_in_depth(picks: DataFrame, gx: np.ndarray, gy: np.ndarray, depths: np.ndarray, velocity: float, least_picks: int) -> DataFrame:
    """Per event the best of all nodes at all depths (km), from P and S arrivals weighted by their uncertainty.

    `picks` also has lat0, lon0, z (the station's depth), is_s and uncertainty. Returns node (all
    nodes of the first depth come first), n_picks, and rms, the weighted root mean square residual.
    """

    def search(table: pa.Table, starts: np.ndarray) -> pa.Table:
        counts = np.diff(np.append(starts, table.num_rows))
        table = table.filter(pa.array(np.repeat(counts >= least_picks, counts)))
        counts = counts[counts >= least_picks]
        starts = np.cumsum(counts) - counts
        x, y, z, t, uncertainty = columns_of(table, "x y z t uncertainty")
        speed = np.where(table["is_s"].to_numpy(), velocity / S_SLOWER, velocity)
        weights, node, rms = uncertainty**-2.0, np.zeros(len(starts), np.int32), np.zeros(len(starts))
        for k, (i, j) in enumerate(zip(starts.tolist(), (starts + counts).tolist())):
            v = speed[i:j, None]
            flat, deep = (distances(x[i:j], y[i:j], gx, gy) / v) ** 2, ((depths - z[i:j, None]) / v) ** 2
            node[k], misfit = best_node_in_depth(flat, deep, t[i:j], weights[i:j])
            rms[k] = np.sqrt(misfit / weights[i:j].sum())
        own = [table[c].take(pa.array(starts)) for c in ("event_id", "lat0", "lon0")]
        return pa.table([*own, pa.array(node), pa.array(counts), pa.array(rms)], ["event_id", "lat0", "lon0", "node", "n_picks", "rms"])

    return map_events(picks, search, "event_id long, lat0 double, lon0 double, node int, n_picks long, rms double")
