"""Missing measures of one area and day, taken from the nearest sensors that have them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from agrolake.operators.places import EARTH_KM

HOUR_US = 3_600_000_000
_CELLS = 4_000_000  # distances held at a time
_FIRST_TRIED = 4


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).to_numpy()


def _km(rows: pa.Table, to: pa.Table) -> np.ndarray:
    """Great-circle distance of each row of one table to each of the other."""
    lat, lon = (np.radians(rows[c].to_numpy().astype(float))[:, None] for c in ("latitude", "longitude"))
    to_lat, to_lon = (np.radians(to[c].to_numpy())[None, :] for c in ("latitude", "longitude"))
    half = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def _first_rows(ids: pa.ChunkedArray, sort: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A row of each distinct id, in order of ids if asked for, and for every row the place of its id among them."""
    names = pc.unique(ids)
    names = names.take(pc.sort_indices(names)) if sort else names
    place = pc.index_in(ids, value_set=names).to_numpy()
    first = np.zeros(len(names), int)
    first[place] = np.arange(len(place))
    return first, place


def day_filler(measures: Sequence[str], km: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function of the stretches of a day and the readings known around them, that gives every hour.

    A stretch starts with the reading at ``_read`` and lasts until ``_last``; only what
    falls on ``day`` is given.  Each missing measure comes from the nearest sensor within
    ``km`` that has it, at equal distance from the smaller sensor_id.
    """
    def fill(stretches: pa.Table, known: pa.Table) -> pa.Table:
        read, last = _numbers(stretches["_read"]), _numbers(stretches["_last"])
        day = stretches["day"].cast(pa.int32()).to_numpy().astype(np.int64) * 24 * HOUR_US
        start = read + np.maximum(-((read - day) // HOUR_US), 0) * HOUR_US
        count = np.maximum((np.minimum(last, day + 24 * HOUR_US - 1) - start) // HOUR_US + 1, 0)
        row = np.repeat(np.arange(len(read)), count)
        hour = start[row] + HOUR_US * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
        takers, taker = _first_rows(stretches["sensor_id"])
        taker = taker[row]
        hours, at = np.unique(hour, return_inverse=True)
        known = known.filter(pc.is_in(known["hour"].cast(pa.int64()), value_set=pa.array(hours)))
        givers, giver = _first_rows(known["sensor_id"], sort=True)
        when = np.searchsorted(hours, _numbers(known["hour"]))
        out, n_filled = {}, np.zeros(len(row), np.int32)
        missing, offered = {}, {}
        for m in measures:
            out[m] = pc.fill_null(stretches[m], 0.0).to_numpy()[row]
            missing[m] = ~(stretches[m].is_valid().to_numpy()[row] & (hour == read[row]))
            has, value = np.zeros((len(hours), len(givers)), bool), np.zeros((len(hours), len(givers)))
            has[when, giver], value[when, giver] = known[m].is_valid().to_numpy(), pc.fill_null(known[m], 0.0).to_numpy()
            offered[m] = has, value
        step = max(1, _CELLS // max(1, len(givers)))
        by_taker = np.argsort(taker, kind="stable")
        for begin in range(0, len(takers) if len(givers) else 0, step):
            block = by_taker[slice(*np.searchsorted(taker[by_taker], [begin, begin + step]))]
            away = _km(stretches.take(takers[begin:begin + step]), known.take(givers))
            away[~(away <= km)] = np.inf
            left, nearest = away.copy(), []
            for _ in range(min(_FIRST_TRIED, len(givers))):
                nearest.append(left.argmin(axis=1))
                left[np.arange(len(left)), nearest[-1]] = np.inf

            for m, (has, value) in offered.items():
                def take(want: np.ndarray, source: np.ndarray) -> np.ndarray:
                    """Fills what the sources have; returns the others."""
                    found = has[at[want], source] & np.isfinite(away[taker[want] - begin, source])
                    got = want[found]
                    out[m][got], missing[m][got] = value[at[got], source[found]], False
                    n_filled[got] += 1
                    return want[~found]
                want = block[missing[m][block]]
                for source in nearest:
                    want = take(want, source[taker[want] - begin])
                # Few are left, or few sensors have the hour: search those that have it.
                want = want[has.any(axis=1)[at[want]]] if len(givers) > len(nearest) else want[:0]
                want = want[np.argsort(at[want], kind="stable")]
                for same in np.split(want, np.flatnonzero(np.diff(at[want])) + 1):
                    having = np.flatnonzero(has[at[same[0]]]) if len(same) else []
                    if len(having):
                        take(same, having[away[np.ix_(taker[same] - begin, having)].argmin(axis=1)])
        return pa.table({"sensor_id": stretches["sensor_id"].take(row), "hour": pa.array(hour).cast(pa.timestamp("us")),
                         **{m: pa.array(out[m], mask=missing[m]) for m in measures}, "n_filled": n_filled})
    return fill
