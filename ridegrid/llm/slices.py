"""Texts of a batch in slices of bounded size, and what workers remember between slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

SLICE_CHARS = 2_000_000
#: Distinct strings that a worker remembers before it starts afresh.
REMEMBERED = 300_000


def text_slices(texts: Iterable[str | None], most: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``most`` characters together; a longer text is a slice of its own."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


class Remembered(dict):
    """Values by string, computed for many missing strings at a time; forgets all when it grows too large."""

    def add_missing(self, keys: set[str], compute: Callable[[list[str]], Iterable]) -> None:
        missing = keys.difference(self)
        if len(self) + len(missing) > REMEMBERED:
            self.clear()
            missing = keys
        missing = list(missing)
        if missing:
            self.update(zip(missing, compute(missing), strict=True))
