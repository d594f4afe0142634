"""Many regular expressions as one deterministic automaton that reads bytes.

Expressions use literals, escapes, classes, groups, `|`, `?`, `*`, `+`, `{n}`,
`{n,}` and `{n,m}`. They are compiled together: positions that can be live at
once become one state (subset construction), states that no input can tell
apart are merged (minimisation), and bytes that all states treat alike share a
column. The result is an array of transitions and, for each state, the set of
rules that match there.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "f": "\f", "v": "\v"}


class _Builder:
    """States with moves on sets of bytes and moves on nothing, built while reading an expression."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[set[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append(set())
        return len(self.moves) - 1

    def add(self, rule: str, ignore_case: bool) -> tuple[int, int]:
        self.rule, self.at, self.ignore_case = rule, 0, ignore_case
        start, end = self.either()
        if self.at < len(rule):
            raise ValueError(f"unexpected {rule[self.at]!r} at {self.at} of {rule!r}")
        return start, end

    def more(self, stops: str) -> bool:
        return self.at < len(self.rule) and self.rule[self.at] not in stops

    def either(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            a, b = self.sequence()
            self.free[start].add(a)
            self.free[b].add(end)
            if not self.more(")"):
                return start, end
            self.at += 1  # the bar

    def sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self.more("|)"):
            begin = self.at
            a, b = self.atom()
            after = self.at
            least, most = self.counts()
            resume = self.at
            for k in range(max(least, most or 0, 1)):
                if k:  # the same part once more
                    self.at = begin
                    a, b = self.atom()
                    assert self.at == after
                if k >= least:
                    self.free[a].add(b)
                self.free[end].add(a)
                end = b
            if most is None:
                loop = self.state()
                self.free[b].add(loop)
                self.free[loop].add(a)
                end = loop
            self.at = resume
        return start, end

    def counts(self) -> tuple[int, int | None]:
        sign = self.rule[self.at : self.at + 1]
        if sign in ("?", "*", "+") and sign:
            self.at += 1
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign != "{":
            return 1, 1
        inner, _, _ = self.rule[self.at + 1 :].partition("}")
        self.at += len(inner) + 2
        low, comma, high = inner.partition(",")
        return int(low), (int(high) if high else None) if comma else int(low)

    def atom(self) -> tuple[int, int]:
        if self.rule[self.at] == "(":
            self.at += 3 if self.rule.startswith("(?:", self.at) else 1
            inner = self.either()
            self.at += 1
            start, end = self.state(), self.state()
            self.free[start].add(inner[0])
            self.free[inner[1]].add(end)
            return start, end
        allowed = self.listed() if self.rule[self.at] == "[" else {self.byte()}
        if self.ignore_case:
            allowed = {ord(c) for b in allowed for c in (chr(b).lower(), chr(b).upper()) if b < 128} | allowed
        start, end = self.state(), self.state()
        self.moves[start].append((frozenset(allowed), end))
        return start, end

    def byte(self) -> int:
        sign = self.rule[self.at]
        self.at += 1
        if sign == "\\":
            sign = self.rule[self.at]
            self.at += 1
            if sign == "x":
                self.at += 2
                return int(self.rule[self.at - 2 : self.at], 16)
            sign = _ESCAPES.get(sign, sign)
        return ord(sign)

    def listed(self) -> set[int]:
        self.at += 1
        inverse = self.rule[self.at] == "^"
        self.at += inverse
        found: set[int] = set()
        while self.rule[self.at] != "]":
            low = high = self.byte()
            if self.rule[self.at] == "-" and self.rule[self.at + 1] != "]":
                self.at += 1
                high = self.byte()
            found |= set(range(low, high + 1))
        self.at += 1
        return set(range(256)) - found if inverse else found


@dataclass
class Automaton:
    """State s reads byte b and goes to step[s, column[b]]; bit r of matches[s] says that rule r ends there."""

    column: np.ndarray
    step: np.ndarray
    matches: np.ndarray

    def scan(self, data: np.ndarray, lanes: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """Where rules end: positions of last bytes in rising order, and the bits of the rules.

        The bytes are cut into lanes that are read side by side. A lane first
        starts in state 0; then lanes whose predecessor ended elsewhere are read
        again from there, until they meet the states found before.
        """
        length = max(64, -(-len(data) // lanes))
        count = -(-len(data) // length)
        padded = np.zeros(length * count, dtype=np.uint8)
        padded[: len(data)] = data
        columns = np.ascontiguousarray(self.column.astype(np.uint8)[padded].reshape(count, length).T)
        width = self.step.shape[1]
        follow = (self.step * width).ravel()
        ends = np.repeat(self.matches, width)
        states = np.empty((length, count), dtype=follow.dtype)
        now = np.zeros(count, dtype=follow.dtype)
        for t in range(length):
            now = follow[now + columns[t]]
            states[t] = now
        begun = np.zeros(count, dtype=follow.dtype)
        while True:
            real = np.concatenate((begun[:1], states[-1, :-1]))
            lane = np.flatnonzero(real != begun)
            if not len(lane):
                place, lane = np.nonzero((ends != 0)[states])
                at = lane * length + place
                order = np.argsort(at)
                order = order[: np.searchsorted(at[order], len(data))]
                return at[order], ends[states[place[order], lane[order]]]
            begun[lane] = now = real[lane]
            for t in range(length):
                now = follow[now + columns[t, lane]]
                apart = now != states[t, lane]
                lane, now = lane[apart], now[apart]
                if not len(lane):
                    break
                states[t, lane] = now


def compile_rules(rules: list[tuple[str, bool]]) -> Automaton:
    """Automaton that finds each (expression, ignore case) wherever it ends in the text."""
    nfa = _Builder()
    ends = [nfa.add(*rule) for rule in rules]
    accept = {end: 1 << r for r, (_, end) in enumerate(ends)}

    def reachable(state: int) -> int:
        """Bits of the states reached on nothing that have moves or end a rule."""
        found, todo = {state}, [state]
        while todo:
            new = nfa.free[todo.pop()] - found
            found |= new
            todo += new
        return sum(1 << s for s in found if nfa.moves[s] or s in accept)

    sets = {allowed for moves in nfa.moves for allowed, _ in moves}
    kinds: dict[tuple[bool, ...], int] = {}
    column = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    example = [int(np.flatnonzero(column == k)[0]) for k in range(len(kinds))]
    goals = [[0] * len(kinds) for _ in nfa.moves]
    for state, moves in enumerate(nfa.moves):
        for allowed, to in moves:
            there = reachable(to)
            for k, byte in enumerate(example):
                if byte in allowed:
                    goals[state][k] |= there

    always = 0  # a match may begin anywhere
    for start, _ in ends:
        always |= reachable(start)
    number, todo, rows, matches = {always: 0}, [always], [], []
    for live in todo:
        row, match = [always] * len(kinds), 0
        while live:
            state = (live & -live).bit_length() - 1
            live &= live - 1
            match |= accept.get(state, 0)
            row = [a | b for a, b in zip(row, goals[state])]
        for goal in row:
            if goal not in number:
                number[goal] = len(number)
                todo.append(goal)
        rows.append([number[goal] for goal in row])
        matches.append(match)
    step = np.array(rows)
    return Automaton(column, *_minimal(step, np.array(matches)))


def _minimal(step: np.ndarray, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that match alike now and after any input; state 0 stays first."""
    group = np.unique(matches, return_inverse=True)[1]
    rng = np.random.default_rng(0)
    while True:
        # Rows of groups are told apart by a random weighted sum modulo 2^64.
        weights = rng.integers(1, 1 << 63, size=step.shape[1] + 1, dtype=np.uint64)
        seen = np.column_stack((group, group[step])).astype(np.uint64) @ weights
        finer = np.unique(seen, return_inverse=True)[1]
        if finer.max() == group.max():
            break
        group = finer
    order: dict[int, int] = defaultdict(lambda: len(order))
    renamed = np.array([order[g] for g in group])
    first = np.unique(renamed, return_index=True)[1]
    return renamed[step[first]].astype(np.int32), matches[first]
