"""A bounded memory of function results, for values that recur within a Python worker's texts."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, computed once while the key stays in use.

    :meth:`trim` is called between texts. Beyond ``limit`` results it starts a new generation;
    results of the last generation come back when asked for, the others are forgotten. So it
    holds at most ``2 * limit`` results and those of one text.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()

    def forget(self) -> None:
        self.older = {}
        self.clear()


_IN_USE: list[Memo] = []


def hold_only(*memos: Memo) -> None:
    """Frees what earlier tasks of this worker remembered in other memos, as a worker outlives its
    tasks and jobs of different kinds follow each other."""
    for memo in _IN_USE:
        if all(memo is not m for m in memos):
            memo.forget()
    _IN_USE[:] = memos
