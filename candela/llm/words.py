"""Numbering of distinct words inside a task."""

from __future__ import annotations


class Numbers(dict):
    """Numbers words from 0 in the order they are met; ``fresh`` lists new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def take_new(self) -> list[str]:
        """The words met since the last call."""
        new, self.fresh = self.fresh, []
        return new
