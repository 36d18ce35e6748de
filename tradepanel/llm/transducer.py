"""Byte-pair encoding compiled to a deterministic transducer that counts tokens.

A word is read one byte at a time. Its encoding grows and shrinks as merges
complete, so each transition carries the change in the number of tokens; the sum
along the path is the token count of what has been read. States and transitions
are made when first needed and kept in one integer table, which numpy then
follows for many words at once.

Why the states are few: the last token of an encoded prefix is the one vocabulary
entry that ends there and may stand after the encoding of what precedes it (two
neighbours are in order if encoding their joined text gives the same two back).
So only the starts from which an entry can still grow matter for what follows,
and an entry has bounded length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

CHANGE_BITS, CHANGE_ZERO = 6, 48  # a transition: next state, then the change plus 48
BLOCK = 20_000


class TokenCounter:
    """Counts the byte-pair tokens of byte strings.

    encode: tokens of a text in which each character stands for one byte.
    vocabulary: all tokens. alphabet: the character for each byte.
    max_states bounds the memory; a fuller table is dropped and built anew.
    """

    def __init__(self, encode: Callable[[str], list[str]], vocabulary: Iterable[str], alphabet: list[str], max_states: int = 150_000):
        self.encode, self.alphabet, self.max_states = encode, alphabet, max_states
        self.entries = set(vocabulary)
        self.growing = {entry[:end] for entry in self.entries for end in range(1, len(entry))}
        self.in_order = lru_cache(maxsize=200_000)(self._in_order)
        self.clear()

    def clear(self) -> None:
        """Forget all states but the first, in which a word begins."""
        self.keys: list[tuple] = [("", (), None)]
        self.numbers = {self.keys[0]: 0}
        self.columns = np.full(256, -1)
        self.table = np.full((1024, 32), -1, np.int32)

    def _in_order(self, left: str | None, right: str) -> bool:
        return self.encode((left or "") + right) == ([left, right] if left else [right])

    def _column(self, symbol: int) -> int:
        if self.columns[symbol] < 0:
            self.columns[symbol] = used = self.columns.max() + 1
            if used == self.table.shape[1]:
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)], axis=1)
        return self.columns[symbol]

    def _compile(self, state: int, symbol: int) -> None:
        """Add one transition. A key holds the longest text that can still grow,
        for each such start its length, the token before it and the tokens before
        it less those of the whole, and the last token."""
        text, starts, last = self.keys[state]
        text += self.alphabet[symbol]
        starts = [(length + 1, before, count) for length, before, count in starts] + [(1, last, 0)]
        for length, before, count in starts:
            token = text[len(text) - length :]
            if token in self.entries and self.in_order(before, token):
                change, last = count + 1, token
                break
        else:
            raise ValueError(f"no encoding ends with {text!r}")
        kept = tuple((length, before, count - change) for length, before, count in starts if text[len(text) - length :] in self.growing)
        key = (text[len(text) - kept[0][0] :] if kept else "", kept, last)
        number = self.numbers.setdefault(key, len(self.keys))
        if number == len(self.keys):
            self.keys.append(key)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        column = self._column(symbol)
        self.table[state, column] = (number << CHANGE_BITS) + change + CHANGE_ZERO

    def count(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word; symbols: the bytes of all words."""
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths), np.int64)
        for first in range(0, len(order), BLOCK):
            if len(self.keys) > self.max_states:
                self.clear()
            words = order[first : first + BLOCK]
            totals[words] = self._follow(symbols, starts[words], lengths[words])
        return totals

    def _follow(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """All words take a step together; the longest come first, so those still
        being read are always the first ones."""
        state, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        reading = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for step, active in enumerate(reading):
            symbol = symbols[starts[:active] + step]
            found = self._moves(state[:active], symbol)
            if (missing := found < 0).any():
                for pair in np.unique(state[:active][missing] * 256 + symbol[missing]).tolist():
                    self._compile(*divmod(pair, 256))
                found = self._moves(state[:active], symbol)
            state[:active] = found >> CHANGE_BITS
            total[:active] += (found & ((1 << CHANGE_BITS) - 1)) - CHANGE_ZERO
        return total

    def _moves(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        column = self.columns[symbol]
        return np.where(column < 0, -1, self.table[state, column])
