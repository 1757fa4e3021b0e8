"""Byte automata: many regular expressions compiled into one table of transitions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}


@dataclass(frozen=True)
class Automaton:
    """States are numbered in steps of 256, so that table[state + byte] is the next state.

    From first_match upwards a state says that patterns match, and matches has which ones.
    """

    table: list[int]
    start: int
    first_match: int
    dead: int
    matches: dict[int, tuple[int, ...]]

    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that begins at this byte, or -1."""
        state, end, table = self.start, -1, self.table
        for position in range(at, len(data)):
            state = table[state + data[position]]
            if state == self.dead:
                break
            if state >= self.first_match:
                end = position + 1
        return end


class _Parser:
    """Literals, escapes, [classes], groups, (?i:either case), |, ?, *, + and {m,n}, all over bytes."""

    def __init__(self, pattern: str):
        self.rest, self.fold = list(reversed(pattern)), False

    def next_is(self, mark: str) -> bool:
        if self.rest and self.rest[-1] == mark:
            self.rest.pop()
            return True
        return False

    def choice(self):
        options = [self.sequence()]
        while self.next_is("|"):
            options.append(self.sequence())
        return ("choice", options)

    def sequence(self):
        parts = []
        while self.rest and self.rest[-1] not in "|)":
            part = self.atom()
            while self.rest and self.rest[-1] in "?*+{":
                mark = self.rest.pop()
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(mark) or self.counts()
                part = ("repeat", part, least, most)
            parts.append(part)
        return ("sequence", parts)

    def counts(self):
        text = ""
        while not self.next_is("}"):
            text += self.rest.pop()
        least, comma, most = text.partition(",")
        return int(least), (int(most) if most else None) if comma else int(least)

    def atom(self):
        if self.next_is("("):
            before = self.fold
            if self.next_is("?"):
                self.rest.pop(), self.rest.pop()
                self.fold = True
            inner = self.choice()
            self.rest.pop()
            self.fold = before
            return inner
        chars = self.members() if self.next_is("[") else {self.char()}
        if self.fold:
            chars |= {c.swapcase() for c in chars}
        allowed = np.zeros(256, bool)
        allowed[[ord(c) for c in chars]] = True
        return ("byte", allowed)

    def char(self) -> str:
        char = self.rest.pop()
        if char != "\\":
            return char
        char = self.rest.pop()
        return chr(int(self.rest.pop() + self.rest.pop(), 16)) if char == "x" else _ESCAPES.get(char, char)

    def members(self) -> set[str]:
        chars: set[str] = set()
        while not self.next_is("]"):
            first = self.char()
            if len(self.rest) > 1 and self.rest[-1] == "-" and self.rest[-2] != "]":
                self.rest.pop()
                chars |= {chr(c) for c in range(ord(first), ord(self.char()) + 1)}
            else:
                chars.add(first)
        return chars


class _Network:
    """States with byte steps and free steps, as read from the patterns."""

    def __init__(self):
        self.steps: list[list[tuple[np.ndarray, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, node, start: int, backwards: bool) -> int:
        """Lay a part of a pattern from start on; returns where it ends."""
        kind = node[0]
        if kind == "byte":
            end = self.state()
            self.steps[start].append((node[1], end))
            return end
        if kind == "sequence":
            for part in reversed(node[1]) if backwards else node[1]:
                start = self.add(part, start, backwards)
            return start
        end = self.state()
        if kind == "choice":
            for option in node[1]:
                self.free[self.add(option, start, backwards)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start, backwards)
        self.free[start].append(end)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            again = self.add(part, loop, backwards)
            self.free[again] += [loop, end]
        for _ in range((most or least) - least):
            start = self.add(part, start, backwards)
            self.free[start].append(end)
        return end

    def closed(self, states) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return frozenset(found)


def compiled(patterns: list[str], *, search: bool = False, backwards: bool = False) -> Automaton:
    """One minimal automaton for all patterns, by subset construction and partition refinement.

    search: a match may begin at any byte that is read, not just the first. backwards: the text is
    read from its end, so a match is complete at the byte where it begins.
    """
    network = _Network()
    root = network.state()
    ends = []
    for pattern in patterns:
        start = network.state()
        network.free[root].append(start)
        ends.append(network.add(_Parser(pattern).choice(), start, backwards))
    masks = np.array([allowed for steps in network.steps for allowed, _ in steps])
    _, samples, kind = np.unique(masks, axis=1, return_index=True, return_inverse=True)
    first = network.closed([root])
    numbers, todo, rows = {first: 0}, [first], []
    for states in todo:
        row = []
        for byte in samples.tolist():
            after = {end for state in states for allowed, end in network.steps[state] if allowed[byte]}
            after = network.closed(after | {root}) if search else network.closed(after)
            if after not in numbers:
                numbers[after] = len(todo)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    steps = np.array(rows)
    hits = [tuple(k for k, end in enumerate(ends) if end in states) for states in todo]
    labels = {hit: k for k, hit in enumerate(sorted(set(hits)))}
    block, count = np.array([labels[hit] for hit in hits]), 0
    while block.max() + 1 > count:
        count = block.max() + 1
        _, block = np.unique(np.column_stack([block, block[steps]]), axis=0, return_inverse=True)
        block = block.reshape(-1)
    # Matching states last: one comparison tells them.
    one = np.array([np.flatnonzero(block == b)[0] for b in range(block.max() + 1)])
    order = sorted(range(len(one)), key=lambda b: len(hits[one[b]]) > 0)
    place = np.empty(len(one), np.int64)
    place[order] = np.arange(len(one)) * 256
    table = place[block[steps[one[order]]]][:, kind.reshape(-1)]
    matches = {int(place[b]): hits[one[b]] for b in range(len(one)) if hits[one[b]]}
    nowhere = numbers.get(frozenset())
    return Automaton(
        table=table.reshape(-1).tolist(),
        start=int(place[block[0]]),
        first_match=min(matches),
        dead=-1 if nowhere is None else int(place[block[nowhere]]),
        matches=matches,
    )
