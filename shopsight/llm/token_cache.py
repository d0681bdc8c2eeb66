"""Tokenizer results remembered per worker, so that each distinct word is encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON definition, read once on the driver and shipped with the tasks."""
    with open(path, encoding="utf-8") as source:
        return source.read()


def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Remembered(dict):
    """word -> encoded form. ``encode`` gives the forms of a list of unknown words.

    ``known`` stays for good; the words met on the way are forgotten together
    once there are ``most`` of them, which bounds a worker's memory.
    """

    def __init__(self, encode: Callable[[list], Iterable], known: dict | None = None, most: int = 800_000):
        super().__init__(known or {})
        self.encode, self.known, self.most = encode, known or {}, most

    def learn(self, words: list) -> None:
        words = set(words)
        new = [w for w in words if w not in self]
        if new:
            if len(self) + len(new) > len(self.known) + self.most:
                self.clear()
                self.update(self.known)
                new = [w for w in words if w not in self]
            self.update(zip(new, self.encode(new)))


_kept: dict = {}


def kept(key: tuple, make: Callable[[], Remembered]) -> Remembered:
    """The worker's cache for ``key``, which outlives a task; a new key replaces the one before."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
