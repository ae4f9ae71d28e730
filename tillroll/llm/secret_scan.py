"""Find secrets in texts with one automaton for all rules.

Each rule is a regular expression whose last part repeats, such as the letters
of a key.  Subset construction turns all rules into one deterministic
automaton, which is then minimised and kept as a table of transitions.  A
single pass over the bytes of a text marks where matches of any rule end; the
few starts are found by reading backwards from there.

Many stretches of text go through the table side by side.  They are cut at
bytes that lead every state back to the first one, so no match crosses a cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import slices, table, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` may use literals, ``\\x20`` and other escapes, classes, groups,
    ``|``, ``?``, ``*`` and ``+``; it covers ASCII and must end in a repeated
    character or class.  Matches are taken from left to right, each as long as
    possible; those with fewer than ``least`` bytes in the repeated end are
    then dropped.
    """

    kind: str
    pattern: str
    least: int = 1
    either_case: bool = False


# Key assignments, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 24),
)

# Published key formats that name their issuer, and private keys in text form.
ISSUED_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 36),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 35),
    Rule("private_key", r"-----BEGIN(\x20[A-Z]+)*\x20PRIVATE\x20KEY-+", 5),
)

LANE_BYTES = 128  # stretches that go through the table side by side are about this long
LONG_BYTES = 4096  # a stretch without a cut for so long goes alone

_PARTS = re.compile(r"\\x[0-9a-fA-F]{2}|\\.|\[(?:\\.|[^\]\\])+\]|.", re.DOTALL)


def _byte(part: str) -> int:
    return int(part[2:], 16) if part.startswith("\\x") else ord(part[-1])


def _byte_class(part: str) -> frozenset[int]:
    if not part.startswith("["):
        return frozenset([_byte(part)])
    members, items = set(), _PARTS.findall(part[1:-1])
    while items:
        low = _byte(items.pop(0))
        if len(items) > 1 and items[0] == "-":
            members |= set(range(low, _byte(items[1]) + 1))
            del items[:2]
        else:
            members.add(low)
    return frozenset(members)


class Places:
    """The places of a pattern: which bytes each takes, where matches begin and end, and what follows what."""

    def __init__(self, rule: Rule):
        self.takes: list[frozenset[int]] = []
        self.after: list[set[int]] = []
        self._parts, self._either_case = _PARTS.findall(rule.pattern), rule.either_case
        empty, first, last = self._choice()
        if self._parts or empty:
            raise ValueError(f"the pattern of {rule.kind} has a stray bracket or matches nothing at all")
        self.first, self.last = frozenset(first), frozenset(last)
        if any(place not in self.after[place] for place in self.last):
            raise ValueError(f"the pattern of {rule.kind} must end in a repeated character or class")
        self.before: list[set[int]] = [{p for p, after in enumerate(self.after) if q in after} for q in range(len(self.takes))]

    def _choice(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self._sequence()
        while self._parts and self._parts[0] == "|":
            self._parts.pop(0)
            other = self._sequence()
            empty, first, last = empty or other[0], first | other[1], last | other[2]
        return empty, first, last

    def _sequence(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        while self._parts and self._parts[0] not in "|)":
            may_miss, begins, ends = self._item()
            for place in last:
                self.after[place] |= begins
            first = first | begins if empty else first
            last = last | ends if may_miss else ends
            empty = empty and may_miss
        return empty, first, last

    def _item(self) -> tuple[bool, set[int], set[int]]:
        part = self._parts.pop(0)
        if part == "(":
            empty, first, last = self._choice()
            self._parts.pop(0)
        else:
            takes = _byte_class(part)
            if self._either_case:
                takes |= {ord(c.swapcase()) for c in map(chr, takes) if c.isascii() and c.isalpha()}
            self.takes.append(takes)
            self.after.append(set())
            empty, first, last = False, {len(self.takes) - 1}, {len(self.takes) - 1}
        if self._parts and self._parts[0] in "?*+":
            sign = self._parts.pop(0)
            if sign in "*+":
                for place in last:
                    self.after[place] |= first
            empty = empty or sign != "+"
        return empty, first, last


class _Search:
    """One rule's part of the automaton.

    A state lists the starts that may still become a match, earliest first,
    each as the places that it has reached.
    """

    def __init__(self, rule: Rule):
        self.rule, self.places = rule, Places(rule)
        self._known: dict[tuple[tuple[frozenset[int], ...], int], tuple[frozenset[int], ...]] = {}

    def matched(self, state: tuple[frozenset[int], ...]) -> bool:
        return bool(state) and bool(state[0] & self.places.last)

    def step(self, state: tuple[frozenset[int], ...], byte: int) -> tuple[frozenset[int], ...]:
        if (state, byte) not in self._known:
            self._known[state, byte] = self._next(state, byte)
        return self._known[state, byte]

    def _next(self, state: tuple[frozenset[int], ...], byte: int) -> tuple[frozenset[int], ...]:
        places, out, taken = self.places, [], set()
        reached = [frozenset().union(*(places.after[p] for p in start)) for start in state]
        if not (self.matched(state) and any(byte in places.takes[p] for p in reached[0])):
            reached.append(places.first)  # a match that goes on lets no other begin
        for start in reached:
            now = frozenset(p for p in start if byte in places.takes[p]) - taken
            if now:
                out.append(now)
                taken |= now
                if now & places.last:
                    if len(out) > 1:
                        raise ValueError(f"a match of {self.rule.kind} may end inside another one that began before it")
                    break
        return tuple(out)


class Automaton:
    """All rules as one table: the next state for each state and class of bytes, and the rules that a state has matched."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        searches = [_Search(rule) for rule in rules]
        self.places = [search.places for search in searches]
        sets = sorted({takes for places in self.places for takes in places.takes}, key=sorted)
        member = np.array([[byte in takes for takes in sets] for byte in range(256)])
        _, example, classes = np.unique(member, axis=0, return_index=True, return_inverse=True)
        self.classes = classes.reshape(256).astype(np.int32)
        states = {((),) * len(searches): 0}
        rows, queue = [], list(states)
        for state in queue:  # grows while it is read
            row = []
            for byte in example.tolist():
                following = tuple(search.step(part, byte) for search, part in zip(searches, state, strict=True))
                if following not in states:
                    states[following] = len(states)
                    queue.append(following)
                row.append(states[following])
            rows.append(row)
        matched = np.array([sum(search.matched(part) << i for i, (search, part) in enumerate(zip(searches, state, strict=True)))
                            for state in queue])
        self._minimise(np.array(rows), matched)

    def _minimise(self, following: np.ndarray, matched: np.ndarray) -> None:
        """Join states that no text can tell apart."""
        _, kind = np.unique(matched, return_inverse=True)
        while True:
            seen = np.column_stack([kind, kind[following]])
            _, example, finer = np.unique(seen, axis=0, return_index=True, return_inverse=True)
            finer = finer.reshape(-1)
            if len(example) == kind.max() + 1:
                break
            kind = finer
        width = following.shape[1]
        self.first = int(finer[0]) * width
        # States are stored as places in the flat table, where the row of each begins.
        self.table = (finer[following[example]] * width).astype(np.int32).ravel()
        self.matched = np.repeat(matched[example], width).astype(np.int64)
        self.resets = (self.table.reshape(-1, width) == self.first).all(axis=0)[self.classes]

    def states(self, body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The state after each byte; every text begins in the first state."""
        classes, out = self.classes[body], np.zeros(len(body), np.int32)
        cuts = np.flatnonzero(self.resets[body]) + 1
        at = np.searchsorted(cuts, np.arange(LANE_BYTES, len(body), LANE_BYTES))
        starts = np.unique(np.concatenate([offsets[:-1], cuts[at[at < len(cuts)]]]))
        starts = starts[starts < len(body)]
        lengths = np.diff(starts, append=len(body))
        for start, length in zip(starts[lengths > LONG_BYTES].tolist(), lengths[lengths > LONG_BYTES].tolist(), strict=True):
            out[start:start + length] = self._alone(classes[start:start + length])
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] <= LONG_BYTES]
        starts, lengths = starts[order], lengths[order]
        state = np.full(len(starts), self.first, np.int32)
        going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        for step, lanes in enumerate(going.tolist()):
            where = starts[:lanes] + step
            state = self.table[state[:lanes] + classes[where]]
            out[where] = state
        return out

    def _alone(self, classes: np.ndarray) -> np.ndarray:
        following, state, out = self.table.tolist(), self.first, []
        for kind in classes.tolist():
            state = following[state + kind]
            out.append(state)
        return np.array(out, np.int32)

    def spans(self, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches in all texts as rule number, first byte and end, ordered by first byte and then by rule."""
        matched = self.matched[self.states(body, offsets)]
        opens = np.zeros(len(body) + 1, bool)
        opens[offsets] = True  # what ends one text does not go on in the next
        found = []
        for number, rule in enumerate(self.rules):
            inside = np.append((matched >> number) & 1, 0).astype(bool)
            first = np.flatnonzero(inside & (opens | ~np.roll(inside, 1)))
            last = np.flatnonzero(inside[:-1] & (opens[1:] | ~inside[1:])) + 1
            free = np.concatenate([[0], last])[:-1]
            free = np.maximum(free, offsets[np.searchsorted(offsets, first, side="right") - 1])
            for i in np.flatnonzero(last - first >= rule.least).tolist():
                found.append((self._start(number, body, int(first[i]), int(free[i])), number, int(last[i])))
        start, number, end = np.array(sorted(found), np.int64).reshape(-1, 3).T
        return number, start, end

    def _start(self, number: int, body: np.ndarray, end: int, free: int) -> int:
        """Where the match begins whose first possible end is ``end``; it lies at or after ``free``."""
        places = self.places[number]
        reached, start = set(places.last), end
        for at in range(end, free - 1, -1):
            reached = {p for p in reached if body[at] in places.takes[p]}
            if not reached:
                break
            if reached & places.first:
                start = at
            reached = set().union(*(places.before[p] for p in reached))
        return start


def secrets_in(text: Column, rules: Sequence[Rule] = BASE_RULES + ISSUED_RULES) -> Column:
    """Secrets of every whole text as an array of ``kind``, ``first`` and ``stop``.

    Positions count code points from 0, and ``stop`` is exclusive.  Spans come
    by ``first``, then in the order of ``rules``.  A null or empty text has none.
    """
    shared = SparkSession.active().sparkContext.broadcast(Automaton(rules))  # a table of some hundred states

    @F.arrow_udf("array<struct<kind: string, first: int, stop: int>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value
        names = pa.array([rule.kind for rule in automaton.rules])
        for column in texts:
            body, offsets = utf8(column)
            kinds, firsts, stops, counts = [], [], [], [np.zeros(1, np.int64)]
            for begin, end in slices(offsets, 4 << 20):
                part = offsets[begin:end + 1]
                piece, part = body[part[0]:part[-1]], part - part[0]
                number, start, stop = automaton.spans(piece, part)
                before = np.concatenate([[0], np.cumsum((piece & 0xC0) != 0x80)]) if len(number) else np.zeros(1, np.int64)
                owner = np.searchsorted(part, start, side="right") - 1
                kinds.append(number)
                firsts.append(before[start] - before[part[owner]])
                stops.append(before[stop] - before[part[owner]])
                counts.append(np.bincount(owner, minlength=end - begin))
            number, first, stop = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (kinds, firsts, stops))
            spans = pa.StructArray.from_arrays([names.take(pa.array(number)), pa.array(first, pa.int32()), pa.array(stop, pa.int32())],
                                               ["kind", "first", "stop"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), spans)

    return scan(text)


def _of(spans: Column, rules: Sequence[Rule]) -> Column:
    """The spans of these rules."""
    return F.filter(spans, lambda s: reduce(Column.__or__, (s["kind"] == rule.kind for rule in rules)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["stop"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the base rules, and the spans of all rules.

    A null text counts as empty.  Repeated rows each give a row.
    """
    found = table(sf_dir, "documents", spark).select("doc_id", secrets_in(F.col("text")).alias("found"))
    spans = F.col("found")
    return found.select("doc_id", *(F.size(_of(spans, [rule])).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES),
                        F.sha2(_listed(_of(spans, BASE_RULES)), 256).alias("base_sha256"), _listed(spans).alias("spans"))
