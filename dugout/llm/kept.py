"""What a Python process keeps from task to task, such as the words that a step has seen.

Spark gives the tasks of one step after another to the same processes. Each process keeps the memory of one step only, so that the
steps of a long job do not add up.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_KEPT: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for this key, made anew when the process has worked with another key since."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def forget() -> None:
    """Free what earlier steps left in this process. Steps that keep nothing themselves begin with it."""
    _KEPT.clear()
