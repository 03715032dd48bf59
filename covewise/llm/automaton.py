"""One deterministic automaton for many regular expressions over bytes.

Rules are compiled together: each becomes a small non-deterministic automaton,
subset construction follows all of them at once from every position, and
minimisation merges equal states. The result is a flat array of transitions,
with the accepting states last, so one comparison per byte tells whether any
rule matches up to here.

Rules may use literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and
``{m,n}``, on ASCII characters.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from dataclasses import dataclass, field


@dataclass
class _Net:
    """States of the non-deterministic automaton."""

    free: list[list[int]] = field(default_factory=list)  # moves that read nothing
    read: list[tuple[frozenset[int], int] | None] = field(default_factory=list)

    def state(self) -> int:
        self.free.append([])
        self.read.append(None)
        return len(self.free) - 1


class _Rule:
    """Builds the states of one rule while reading it from left to right."""

    def __init__(self, net: _Net, text: str):
        self.net, self.text, self.at = net, text, 0

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self, start: int) -> int:
        end = self.net.state()
        while True:
            branch = self.net.state()
            self.net.free[start].append(branch)
            self.net.free[self.sequence(branch)].append(end)
            if self.peek() != "|":
                return end
            self.take()

    def sequence(self, start: int) -> int:
        while self.peek() and self.peek() not in "|)":
            begin = self.at
            end = self.item(start)
            after = self.at
            least, most = self.times()
            resume = self.at
            if (least, most) != (1, 1):
                end = start
                for k in range(max(least, most or least + 1)):
                    inner = self.net.state()
                    self.net.free[end].append(inner)
                    self.at = begin
                    last = self.item(inner)
                    assert self.at == after
                    out = self.net.state()
                    self.net.free[last].append(out)
                    if k >= least:
                        self.net.free[end].append(out)
                        if most is None:
                            self.net.free[out].append(inner)
                    end = out
            self.at = resume
            start = end
        return start

    def times(self) -> tuple[int, int | None]:
        sign = self.peek()
        if sign and sign in "?*+":
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign != "{":
            return 1, 1
        inside, self.at = self.text[self.at + 1 :].split("}")[0], self.text.index("}", self.at) + 1
        least, comma, most = inside.partition(",")
        return int(least), (int(most) if most else None) if comma else int(least)

    def item(self, start: int) -> int:
        if self.peek() == "(":
            self.take()
            end = self.choice(start)
            self.take()
            return end
        end = self.net.state()
        self.net.read[start] = (self.symbols(), end)
        return end

    def symbols(self) -> frozenset[int]:
        if (c := self.take()) != "[":
            return frozenset([self.escaped(c)])
        found: set[int] = set()
        while (c := self.take()) != "]":
            low = self.escaped(c)
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                found.update(range(low, self.escaped(self.take()) + 1))
            else:
                found.add(low)
        return frozenset(found)

    def escaped(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self.take()
        if c != "x":
            return ord(c)
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)


def either_case(word: str) -> str:
    """A rule for ``word`` with letters in either case."""
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in word)


@dataclass
class Automaton:
    """``moves[state | byte]`` is the next state; states are multiples of 256, matching ones from ``accepting`` on."""

    moves: array
    start: int
    accepting: int
    rules: dict[int, frozenset[int]]  # which rules a state matches

    def ends(self, data: bytes) -> list[tuple[int, int]]:
        """``(rule, end)`` where a match that starts anywhere can't be made longer, in one pass over the bytes."""
        moves, state, accepting = self.moves, self.start, self.accepting
        hits = []
        for at, byte in enumerate(data):
            state = moves[state | byte]
            if state >= accepting:
                hits.append((at, state))
        out, open_ = [], {}
        for at, state in hits:
            now = self.rules[state]
            out += [(rule, end) for rule, end in open_.items() if end < at or rule not in now]
            open_ = dict.fromkeys(now, at + 1)
        return out + list(open_.items())


def compile_rules(rules: list[str]) -> Automaton:
    """The smallest automaton that tells at each byte which rules match up to it."""
    net = _Net()
    root, final = net.state(), {}
    for number, text in enumerate(rules):
        begin = net.state()
        net.free[root].append(begin)
        final[_Rule(net, text).choice(begin)] = number

    def spread(states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in net.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        # only states that read or end a rule tell subsets apart
        return frozenset(s for s in seen if net.read[s] or s in final)

    # bytes that no rule tells apart share a column
    groups = defaultdict(list)
    sets = list({r[0] for r in net.read if r})
    for byte in range(256):
        groups[tuple(byte in s for s in sets)].append(byte)
    columns = list(groups.values())

    begin = spread([root])
    number, rows, todo = {begin: 0}, [], [begin]
    for subset in todo:  # grows while it is read
        row = []
        for column in columns:
            target = begin | spread([net.read[s][1] for s in subset if net.read[s] and column[0] in net.read[s][0]])
            if target not in number:
                number[target] = len(todo)
                todo.append(target)
            row.append(number[target])
        rows.append(row)
    matched = [frozenset(final[s] for s in subset if s in final) for subset in todo]

    # states are equal if they match the same rules and move to equal states
    ids: dict = {}
    kind = [ids.setdefault(m, len(ids)) for m in matched]
    while True:
        finer: dict = {}
        new = [finer.setdefault((kind[s], *(kind[t] for t in row)), len(finer)) for s, row in enumerate(rows)]
        same = len(finer) == len(set(kind))
        kind = new
        if same:
            break
    one = {k: s for s, k in reversed(list(enumerate(kind)))}
    order = sorted(one, key=lambda k: (bool(matched[one[k]]), one[k]))
    place = {k: 256 * at for at, k in enumerate(order)}
    moves = array("l", bytes(8 * 256 * len(order)))
    for k in order:
        for column, target in zip(columns, rows[one[k]], strict=True):
            for byte in column:
                moves[place[k] | byte] = place[kind[target]]
    plain = sum(not matched[one[k]] for k in order)
    return Automaton(moves, place[kind[0]], 256 * plain, {place[k]: matched[one[k]] for k in order if matched[one[k]]})
