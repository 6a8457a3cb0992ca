"""Finds credentials in texts: by known patterns, and by formats learned from them.

What the patterns find serves as labelled credentials.  For each kind, and for
ordinary strings, the prefix tree of a sample is turned into a probabilistic
automaton: states that are followed alike, as far as their counts can tell, are
merged, which generalises from the strings seen to their format.  Every other
string of a text is then scored: it is a credential if some kind's automaton
gives it a likelihood far above that of the ordinary strings.

Texts are searched as UTF-8 bytes; spans count characters.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlens.llm.words import slices

KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"
SPANS = "array<struct<kind:string,start:int,end:int,known:boolean>>"

# Searched in texts with A-Z in lower case.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
_STRING = re.compile(rb"[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/_]={0,2}")

_CONTINUED = bytes(range(0x80, 0xC0))

# Strings of a kind to learn from, and their greatest length.
SAMPLE = 2000
LONGEST = 256
# Part of the groups in which sampled strings are ranked first.
GROUPS = 64
# How sure the counts must be that two states differ (a smaller value merges more).
DOUBT = 0.05
# A step that ordinary strings never took.
UNSEEN = math.log(1e-4)
# How much likelier than an ordinary string a credential must be.
ODDS = math.log(100)


def known_spans(data: bytes) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, value_start)`` of the credentials that the patterns
    find, in bytes, by start and then kind."""
    lower = data.lower()
    found = [(m.start(), 0, m.end(), m.start(1)) for m in _ASSIGN.finditer(lower) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        found += [(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(data)]
    return sorted(found)


def other_strings(data: bytes, known: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings of at least 12 characters that touch no known span."""
    at, covered = 0, 0
    for m in _STRING.finditer(data):
        start, end = m.span()
        while at < len(known) and known[at][0] < end:
            covered = max(covered, known[at][2])
            at += 1
        if covered <= start:
            yield start, end


class FormatAutomaton:
    """A probabilistic automaton of strings, merged from their prefix tree."""

    def __init__(self, strings: list[bytes], doubt: float = DOUBT):
        self.visits, self.ends, self.steps = [0], [0], [{}]
        for string in strings:
            state = 0
            self.visits[0] += 1
            for symbol in string:
                step = self.steps[state].setdefault(symbol, [len(self.visits), 0])
                if step[0] == len(self.visits):
                    self.visits.append(0)
                    self.ends.append(0)
                    self.steps.append({})
                step[1] += 1
                state = step[0]
                self.visits[state] += 1
            self.ends[state] += 1
        self._width = math.sqrt(0.5 * math.log(2 / doubt))
        self._merge()
        self.log_steps = {
            state: {symbol: (step[0], math.log(step[1] / self.visits[state])) for symbol, step in self.steps[state].items()}
            for state in self.states}
        self.log_ends = {state: math.log(self.ends[state] / self.visits[state]) if self.ends[state] else -math.inf
                         for state in self.states}

    def _merge(self) -> None:
        """Merge the subtree with the most visits into the first settled state
        that it is compatible with, or settle its root, until none is left."""
        self.states = [0]
        fringe = [(-step[1], step[0], 0, symbol) for symbol, step in self.steps[0].items()]
        heapq.heapify(fringe)
        while fringe:
            _, tree, parent, symbol = heapq.heappop(fringe)
            if self.steps[parent][symbol][0] != tree or tree in self.states:
                continue
            match = next((state for state in self.states if self._compatible(state, tree)), None)
            if match is None:
                self.states.append(tree)
            else:
                self.steps[parent][symbol][0] = match
                self._fold(match, tree)
            settled = set(self.states)
            fringe = [(-step[1], step[0], state, symbol) for state in self.states
                      for symbol, step in self.steps[state].items() if step[0] not in settled]
            heapq.heapify(fringe)

    def _compatible(self, state: int, tree: int) -> bool:
        pairs = [(state, tree)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            bound = self._width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in self.steps[a].keys() | self.steps[b].keys():
                one, other = self.steps[a].get(symbol), self.steps[b].get(symbol)
                if abs((one[1] if one else 0) / n - (other[1] if other else 0) / m) > bound:
                    return False
                if one and other:
                    pairs.append((one[0], other[0]))
        return True

    def _fold(self, state: int, tree: int) -> None:
        pairs = [(state, tree)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (below, n) in self.steps[b].items():
                own = self.steps[a].get(symbol)
                if own:
                    own[1] += n
                    pairs.append((own[0], below))
                else:
                    self.steps[a][symbol] = [below, n]

    def log_likelihood(self, string: bytes, unseen: float = -math.inf) -> float:
        """Of a string; a step never taken counts ``unseen`` and keeps the state."""
        state, total = 0, 0.0
        for symbol in string:
            state, own = self.log_steps[state].get(symbol, (state, unseen))
            total += own
            if total == -math.inf:
                return total
        return total + max(self.log_ends[state], unseen)


class SecretFormats:
    """Automata of credential kinds and of ordinary strings."""

    def __init__(self, strings: dict[str, list[bytes]]):
        self.kinds = {KINDS.index(kind): FormatAutomaton(own) for kind, own in sorted(strings.items())
                      if kind != ORDINARY and own}
        self.ordinary = FormatAutomaton(strings.get(ORDINARY) or [b""])

    def kind_of(self, string: bytes) -> int | None:
        """The kind whose format the string most likely has, if any."""
        best, kind = max(((a.log_likelihood(string), -k) for k, a in self.kinds.items()), default=(-math.inf, 0))
        if best == -math.inf or best < self.ordinary.log_likelihood(string, UNSEEN) + ODDS:
            return None
        return -kind

    def find(self, data: bytes) -> list[dict]:
        """All credentials of a text, known ones and others, by start and kind."""
        known = known_spans(data)
        spans = [(start, kind, end, True) for start, kind, end, _ in known]
        if self.kinds:
            for start, end in other_strings(data, known):
                kind = self.kind_of(data[start:end])
                if kind is not None:
                    spans.append((start, kind, end, False))
        characters, last, count = {}, 0, 0
        for place in sorted({p for start, _, end, _ in spans for p in (start, end)}):
            count += len(data[last:place].translate(None, _CONTINUED))
            characters[place], last = count, place
        return [{"kind": KINDS[kind], "start": characters[start], "end": characters[end], "known": known}
                for start, kind, end, known in sorted(spans)]


def _samples(size: int):
    """The strings of each kind with the smallest checksums, ``size`` a task."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set] = {kind: set() for kind in (*KINDS, ORDINARY)}
        limits = dict.fromkeys(kept, 1 << 32)

        def offer(kind: str, value: bytes, start: int = 0) -> None:
            order = crc32(value, start & 0xFFFFFFFF)
            if order < limits[kind] and len(value) <= LONGEST:
                kept[kind].add((order, value))
                if len(kept[kind]) >= 2 * size:
                    kept[kind] = set(heapq.nsmallest(size, kept[kind]))
                    limits[kind] = max(kept[kind])[0]

        for batch in batches:
            for part in slices([batch], "text"):
                for data in part.column("text").to_pylist():
                    known = known_spans(data)
                    for _, kind, end, value in known:
                        offer(KINDS[kind], data[value:end])
                    for start, end in other_strings(data, known):
                        # By place too: words that stand often count often.
                        offer(ORDINARY, data[start:end], start + 1)
        rows = [(kind, *entry) for kind, own in kept.items() for entry in heapq.nsmallest(size, own)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.binary()))],
            names=["kind", "place", "value"])

    return sample


def learn_formats(docs: DataFrame, sample: int = SAMPLE) -> SecretFormats:
    """Formats learned from the credentials that the patterns find in ``docs``
    (``text``) and from its ordinary strings: of each, the ``sample`` strings of
    up to 256 characters with the smallest checksums, credentials once each."""
    found = docs.where("text is not null").select(F.col("text").cast("binary").alias("text")).mapInArrow(
        _samples(sample), "kind string, place long, value binary").distinct()

    def first(strings: DataFrame, *keys) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("place", "value")
        return strings.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)

    strings: dict[str, list[bytes]] = {}
    for r in first(first(found, "kind", F.col("place") % GROUPS), "kind").orderBy("kind", "n").collect():
        strings.setdefault(r.kind, []).append(bytes(r.value))
    return SecretFormats(strings)


def with_secrets(docs: DataFrame, formats: SecretFormats, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, replaced where it exists: kind, start and end
    (exclusive, in characters) of every credential, by start and then kind, and
    whether a pattern ``known`` found it.  A null or empty text has none."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_())]))

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([formats.find(text.as_py() or b"") for text in texts], spans)

    return docs.withColumn("secrets", F.arrow_udf(find, SPANS)(F.col(text_col).cast("binary")))
