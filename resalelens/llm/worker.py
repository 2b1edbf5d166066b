"""What a Python worker keeps from task to task."""

from collections.abc import Callable, Hashable

_HELD: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], object]) -> object:
    """`make()`, kept until another key is asked for: large tables of different operators never add up."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def release() -> None:
    """Lets go of what earlier operators kept; called by those that keep nothing themselves."""
    _HELD.clear()
