"""Objects that are costly to build, kept for the life of a Python worker."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """The object made for ``key`` in this process, or a new one.

    Tasks bring their own copy of this package, so its globals last for one
    task only; a module of the process holds what later tasks use again.
    """
    store = sys.modules.setdefault("plumage_kept", ModuleType("plumage_kept")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
