"""State of the visit stream: neighbours are right for short and long histories, and short ones cost two accesses a batch."""

from __future__ import annotations

import random

from pyspark.sql import Row

from wheelyard.streaming.visit_changes import VisitPlaces


class Held:
    """State of one carriage in memory that counts how often it is read or written."""

    def __init__(self):
        self.value, self.map, self.used = None, {}, 0

    def getValueState(self, *_):
        return self

    getMapState = getValueState

    def _use(self, result=None):
        self.used += 1
        return result

    def exists(self):
        return self._use(self.value is not None)

    def get(self):
        return self._use(self.value)

    def update(self, value):
        self.value = self._use(value)

    def containsKey(self, key):
        return self._use(key in self.map)

    def getValue(self, key):
        return self._use(self.map[key])

    def updateValue(self, key, value):
        self.map[key] = self._use(value)


def _placed(count: int, batches: int) -> tuple[dict, int]:
    """Made-up visits that arrive in any order: their last known neighbours, and the number of state accesses."""
    visits = [Row(order_number=i, day=None if i < 3 else i * 9, serials=[str(i)]) for i in range(count)]
    random.Random(1).shuffle(visits)
    state, places, found = Held(), VisitPlaces(), {}
    places.init(state)
    for b in range(batches):
        for r in places.handleInputRows((1,), iter(visits[b::batches]), None):
            found[r["order_number"]] = (r["before"], r["after"])
    return found, state.used


def test_neighbours_of_short_and_long_histories():
    for count in (1, 12, 150, 900):
        found, _ = _placed(count, 5 if count > 5 else 1)
        assert found == {i: ([str(i - 1)] if i else None, [str(i + 1)] if i + 1 < count else None) for i in range(count)}


def test_a_short_history_is_read_and_written_once_a_batch():
    assert _placed(12, 4)[1] == 8
