"""Vectorized operations for partitions that hold complete series in a single Arrow table."""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OffsetMatches:
    """An index of each row's matches at exact time offsets in its series. Nulls never match.

    Rows are sorted by series, time (nulls last) and ``id``. A row's matches for one offset then
    form a contiguous range, which is found by binary search.
    """

    def __init__(
        self,
        table: pa.Table,
        keys: Sequence[str],
        time_col: str,
        offsets: Mapping[str, int],
    ):
        series_ids = np.zeros(len(table), np.int64)
        for key in keys:
            series_ids = _dictionary_encode(
                pa.array(
                    series_ids * len(table)
                    + _dictionary_encode(table[key].combine_chunks())
                )
            )
        times = table[time_col].fill_null(0)
        unique_times = np.sort(times.unique().to_numpy())
        time_idx = np.where(
            _not_null_mask(table, time_col),
            unique_times.searchsorted(times.to_numpy()),
            len(unique_times),
        )
        sort_key = series_ids * (len(unique_times) + 1) + time_idx
        ids = table["id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        order = np.lexsort((ids, sort_key))
        sort_key = sort_key[order]
        time_idx = time_idx[order]
        ids = ids[order]
        is_matchable = _not_null_mask(table, *keys, time_col)[order]

        self._table = table
        self._order = order
        self._series = series_ids[order]
        self._places = np.cumsum(
            np.r_[True, (sort_key[1:] != sort_key[:-1]) | (ids[1:] != ids[:-1])]
        )
        self._runs, self._copies = {}, np.ones(len(table))
        for name, offset in offsets.items():
            lagged_idx = unique_times.searchsorted(unique_times - offset)
            time_exists = (
                unique_times.take(lagged_idx, mode="clip") == unique_times - offset
            ).take(time_idx, mode="clip")
            search_key = sort_key - time_idx + lagged_idx.take(time_idx, mode="clip")
            search_key = np.where(is_matchable & time_exists, search_key, -1)
            start = sort_key.searchsorted(search_key)
            count = sort_key.searchsorted(search_key, "right") - start
            self._runs[name] = start, count
            self._copies *= np.maximum(count, 1)
        self._sizes = np.bincount(self._series, self._copies)

    def beyond(self, max_rows: int) -> pa.Table:
        """Return the input rows of series that would exceed ``max_rows`` after fan-out."""
        return self._table.take(self._order[self._sizes[self._series] > max_rows])

    def within(
        self, max_rows: int, value_col: str, chunk_rows: int
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Yield the series that fit ``max_rows``, with one row per combination of matches.

        Each item is a table of about ``chunk_rows`` rows, holding each match's ``value_col``, and
        the start index of each row's series. Rows are ordered by time, ``id`` and the matched ids.
        """
        within_limit = self._sizes <= max_rows
        row_idx = np.flatnonzero(within_limit[self._series])
        chunk_ids = (np.cumsum(self._sizes * within_limit) // chunk_rows)[
            self._series[row_idx]
        ]
        for chunk in np.split(row_idx, np.flatnonzero(np.diff(chunk_ids)) + 1):
            yield self._multiplied(chunk, value_col)

    def _multiplied(
        self, row_idx: np.ndarray, value_col: str
    ) -> tuple[pa.Table, np.ndarray]:
        fanout = self._copies[row_idx].astype(np.int64)
        source_idx = np.repeat(row_idx, fanout)
        combination_idx = np.arange(len(source_idx)) - np.repeat(
            np.cumsum(fanout) - fanout, fanout
        )
        match_indices = []
        for start, count in reversed(self._runs.values()):
            combination_idx, match_pos = np.divmod(
                combination_idx, np.maximum(count[source_idx], 1)
            )
            match_indices.append(
                np.where(count[source_idx] > 0, start[source_idx] + match_pos, -1)
            )
        if self._places[-1] < len(self._places):
            # Rows with the same series, time and id can only be ordered by their matches.
            order = np.lexsort(
                [self._places[idx] for idx in (*match_indices, source_idx)]
            )
            source_idx, match_indices = source_idx[order], [
                idx[order] for idx in match_indices
            ]
        matched = self._table.take(self._order[source_idx])
        for name, idx in zip(self._runs, reversed(match_indices)):
            values = self._table[value_col].take(
                pa.array(self._order[idx], mask=idx < 0)
            )
            matched = matched.append_column(name, values)
        series_ids = self._series[source_idx]
        return matched, series_ids.searchsorted(series_ids)


def rolling_sum(
    values: np.ndarray, series_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Sum the ``window_size`` values ending at each row, without crossing the start of its series."""
    prefix_sums = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return (
        prefix_sums[1:]
        - prefix_sums[
            np.maximum(np.arange(1, len(prefix_sums)) - window_size, series_starts)
        ]
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _not_null_mask(table: pa.Table, *columns: str) -> np.ndarray:
    return np.all([table[column].is_valid().to_numpy() for column in columns], axis=0)
