"""Cheapest edits that turn a conversation's roles into an alternating one.

The edits found so far for each state are strings that mostly begin alike, so
they are kept as linked nodes with shared beginnings.  Equally cheap strings are
compared by their longest common prefix, which links over 1, 2, 4, ... edits and
a rolling hash of each beginning find in logarithmic time.
"""

from __future__ import annotations

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

#: Letters of the edits.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

#: States: nothing yet, after a leading system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWING = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE_STATES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


class EditStrings:
    """Strings of edits; each node is a string's last edit, linked to the one before it.

    A node at depth d links to its ancestors 1, 2, 4, ... edits back, up to the
    greatest power of two that divides d: two links a node on average.
    """

    def __init__(self, modulus: int = _MODULUS) -> None:
        self.modulus = modulus
        self.letters, self.depths, self.hashes, self.links = [""], [0], [0], [()]

    def extend(self, node: int, letter: str) -> int:
        """The node of the string at ``node`` followed by ``letter``."""
        depth, links, step = self.depths[node] + 1, [node], 2
        while depth % step == 0:
            links.append(self.links[links[-1]][len(links) - 1])
            step *= 2
        self.letters.append(letter)
        self.depths.append(depth)
        self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % self.modulus)
        self.links.append(tuple(links))
        return len(self.letters) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.links[node][0]
        return "".join(reversed(letters))

    def _beginning(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = next(up for up in reversed(self.links[node]) if self.depths[up] >= depth)
        return node

    def _equal(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal, letter by letter up to where they join."""
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.links[a][0], self.links[b][0]
        return True

    def precedes(self, a: int, b: int) -> bool:
        """Whether the string at ``a`` comes before that at ``b``, by code points."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._beginning(a, depth), self._beginning(b, depth)
        if self.hashes[x] == self.hashes[y]:
            if self._equal(x, y):
                return self.depths[a] < self.depths[b]
            return self.text(a) < self.text(b)  # unequal strings with one hash
        while True:
            for up_x, up_y in zip(reversed(self.links[x]), reversed(self.links[y])):
                if self.hashes[up_x] != self.hashes[up_y]:
                    x, y = up_x, up_y
                    break
            else:
                break
        # Here the strings differ for the first time, if what lies before is equal indeed.
        if self._equal(self.links[x][0], self.links[y][0]):
            return self.letters[x] < self.letters[y]
        return self.text(a) < self.text(b)


def cheapest_edits(turns: str, modulus: int = _MODULUS) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first by code points.

    ``turns`` has one character a turn: the role's initial, in upper case if the
    turn is cut off, or ``x`` if it must go.  The result's roles are nothing, or
    user and assistant in turns, ending with the assistant, after at most one
    system turn.  Deleting costs 4; inserting, changing a role and leaving a turn
    cut off cost 3 each.
    """
    strings = EditStrings(modulus)
    best: dict[int, tuple[int, int]] = {_START: (0, 0)}

    def offer(table: dict[int, tuple[int, int]], state: int, cost: int, node: int, letter: str) -> None:
        known = table.get(state)
        if known is None or cost <= known[0]:
            new = strings.extend(node, letter)
            if known is None or cost < known[0] or strings.precedes(new, known[1]):
                table[state] = cost, new

    def insert(table: dict[int, tuple[int, int]]) -> None:
        for _ in range(2):  # two insertions in a row reach every state
            for state, (cost, node) in list(table.items()):
                offer(table, _FOLLOWING[state], cost + 3, node, INSERT)

    insert(best)
    for turn in turns:
        after: dict[int, tuple[int, int]] = {}
        left = 3 if turn.isupper() else 0
        role = _ROLE_STATES.get(turn.lower())
        for state, (cost, node) in best.items():
            offer(after, state, cost + 4, node, DELETE)
            if turn == "x":
                continue
            if role == _FOLLOWING[state] or (role == _SYSTEM and state == _START):
                offer(after, role, cost + left, node, KEEP)
            offer(after, _FOLLOWING[state], cost + left + 3, node, REROLE)
        insert(after)
        best = after
    ends = [best[state] for state in (_START, _ASSISTANT) if state in best]
    cost, node = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or (other_cost == cost and strings.precedes(other, node)):
            cost, node = other_cost, other
    return cost, strings.text(node)


def edited_turns(turns: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns that the edits leave: 1-based position of the source and new role, None where there is none."""
    result, position, state = [], 0, _START
    for letter in edits:
        position += letter != INSERT
        if letter == DELETE:
            continue
        system = letter == KEEP and turns[position - 1] in "sS"
        state = _SYSTEM if system else _FOLLOWING[state]
        result.append((None if letter == INSERT else position, None if letter == KEEP else _ROLES[state]))
    return result
