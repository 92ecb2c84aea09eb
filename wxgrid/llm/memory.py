"""Token ids of words, remembered between texts and tasks within bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

KNOWN_CHARACTERS = 6_000_000
WORD_OVERHEAD = 6


class WordMemory:
    """Joins the encoded ids of words, and encodes only words not met lately.

    Words live in two generations. When the younger one is full it becomes the older one, whose words
    come back when they are met again, so frequent words stay and rare ones go.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode = encode
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.held = 0

    def join(self, words: list[str]) -> bytes:
        """The encoded words, one after another."""
        distinct = set(words)
        if missing := [word for word in distinct if word not in self.young]:
            if self.held > KNOWN_CHARACTERS:
                self.old, self.young, self.held, missing = self.young, {}, 0, list(distinct)
            new = [word for word in missing if word not in self.old]
            self.young.update((word, self.old[word]) for word in missing if word in self.old)
            self.young.update(zip(new, self.encode(new), strict=True))
            self.held += sum(map(len, missing)) + WORD_OVERHEAD * len(missing)
        return b"".join(map(self.young.__getitem__, words))
