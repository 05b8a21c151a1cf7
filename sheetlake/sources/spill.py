"""Data of one file that may outgrow a task's memory: kept in a temporary file beyond a few megabytes.

The files have no name, so the system removes them as soon as they are closed.
"""

from __future__ import annotations

import pickle
import tempfile
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

# Bytes that stay in memory.
IN_MEMORY = 8 * 2**20


class StoredValues(Sequence):
    """Values that are all appended first and then read by their place; only their places stay in memory."""

    def __init__(self, values: Iterable = ()):
        self._file = tempfile.SpooledTemporaryFile(max_size=IN_MEMORY)
        self._starts = array("q", [0])
        for value in values:
            self.append(value)

    def append(self, value):
        self._starts.append(self._starts[-1] + self._file.write(pickle.dumps(value, pickle.HIGHEST_PROTOCOL)))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def __getitem__(self, place: int):
        start, end = self._starts[place], self._starts[place + 1]
        self._file.seek(start)
        return pickle.loads(self._file.read(end - start))


def sorted_rows(rows: Iterable[tuple[int, list]]) -> Iterator[tuple[int, list]]:
    """(row number, cells) by number; the cells of rows with one number are joined in their order."""
    numbers, stored = array("q"), StoredValues()
    for row_no, cells in rows:
        numbers.append(row_no)
        stored.append(cells)
    order = sorted(range(len(numbers)), key=numbers.__getitem__)
    for row_no, places in groupby(order, key=numbers.__getitem__):
        yield row_no, [cell for place in places for cell in stored[place]]
