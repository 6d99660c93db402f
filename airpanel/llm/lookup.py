"""Lookup tables that tasks share."""

from __future__ import annotations

import pickle
from functools import lru_cache


@lru_cache(maxsize=4)
def _build(kind: type, state: bytes) -> object:
    return kind(*pickle.loads(state))


class Lookup:
    """A table that travels with a task as plain data; a worker builds it once and keeps it for later tasks."""

    def __init__(self, *state: object):
        self._state = pickle.dumps(state)

    def __reduce__(self):
        return _build, (type(self), self._state)
