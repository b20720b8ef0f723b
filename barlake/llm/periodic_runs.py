"""Periodic runs: stretches of a text that repeat one phrase over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that no neighbouring word
extends, at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words long.

The words of a stretch build a suffix automaton, whose states form a tree by their suffix links.  The
words are then appended once more, one by one.  All suffixes that end at a word lie on the path from its
state to the root.  Each part of that path still carries the place where its suffixes ended last; the part's
longest suffix and the distance to that place show a square whenever the distance is no longer than the
suffix, and the square's start and period name the run.  The path is then coloured with the new place.  A
link-cut tree keeps parts of equal colour together, so a word costs about log n steps.

Most words of a text cannot lie in any run: three words in a row that do so occur at least three times in it.
:func:`candidate_stretches` finds the stretches made of such words, for many texts at once, and only these
are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.texts import map_texts

MIN_PERIODS = 4
MIN_WORDS = 6


class Run(NamedTuple):
    start: int
    length: int
    period: int


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: each state's link and longest suffix, and the state of each prefix."""
    moves: list[dict[int, int]] = [{}]
    link, longest, prefixes = [-1], [0], []
    last = 0
    for word in words:
        state = len(link)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at >= 0:
            target = moves[at][word]
            if longest[target] > longest[at] + 1:
                copy = len(link)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(word) == target:
                    moves[at][word] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return link, longest, prefixes


class PathColours:
    """Tree whose paths to the root are coloured one after the other: a link-cut tree without re-rooting.

    Each splay tree holds one vertical stretch of equal colour, ordered by depth, with the colour at its root.
    """

    def __init__(self, parents: list[int]):
        self.up = list(parents)  # parent in the splay tree, or of the stretch's top node in the tree itself
        self.above = [-1] * len(parents)
        self.below = [-1] * len(parents)
        self.colour = [-1] * len(parents)

    def _is_top(self, node: int) -> bool:
        up = self.up[node]
        return up < 0 or self.above[up] != node and self.below[up] != node

    def _rotate(self, node: int) -> None:
        up, above, below = self.up, self.above, self.below
        parent = up[node]
        grand = up[parent]
        if grand >= 0:
            if above[grand] == parent:
                above[grand] = node
            elif below[grand] == parent:
                below[grand] = node
        if above[parent] == node:
            inner = above[parent] = below[node]
            below[node] = parent
        else:
            inner = below[parent] = above[node]
            above[node] = parent
        if inner >= 0:
            up[inner] = parent
        up[parent] = node
        up[node] = grand

    def _splay(self, node: int) -> None:
        while not self._is_top(node):
            parent = self.up[node]
            if self._is_top(parent):
                self.colour[node] = self.colour[parent]
            else:
                grand = self.up[parent]
                if self._is_top(grand):
                    self.colour[node] = self.colour[grand]
                self._rotate(parent if (self.above[parent] == node) == (self.above[grand] == parent) else node)
            self._rotate(node)

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``node`` to the root; yields the deepest node and old colour of each part of it."""
        lower = -1
        while node >= 0:
            self._splay(node)
            old = self.colour[node]
            if old >= 0:
                yield node, old
            cut = self.below[node]
            if cut >= 0:
                self.colour[cut] = old
            self.below[node] = lower
            lower, node = node, self.up[node]
        self.colour[lower] = colour


def runs_of(words: list[int], first: int = 0) -> list[Run]:
    """All runs of ``words``, by start, then period; ``first`` is the number of the first word."""
    link, longest, prefixes = suffix_links(words)
    paths = PathColours(link)
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        for node, before in paths.recolour(state, end):
            period, length = end - before, longest[node] + end - before
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                ends[end + 1 - length, period] = end
    return sorted(Run(first + start, end + 1 - start, period) for (start, period), end in ends.items())


def candidate_stretches(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` of ``words`` outside of which no run lies; ``texts`` numbers each word's text.

    Windows of three words within a stretch must occur three times in it; what is left after dropping the
    others falls into shorter stretches, which are looked at again until none changes.
    """
    at = np.arange(max(0, len(words) - 2))
    at = at[texts[:-2] == texts[2:]] if len(at) else at
    groups = texts[at].astype(np.int64)
    names = np.unique(np.column_stack([words[at], words[at + 1], words[at + 2]]) @ _MIX, return_inverse=True)[1] if len(at) else at
    while len(at):
        kinds, counts = np.unique(groups * (int(names.max()) + 1) + names, return_inverse=True, return_counts=True)[1:]
        kept = counts[kinds] >= 3
        at, names, before = at[kept], names[kept], groups[kept]
        breaks = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(before) != 0)])[: len(at)]
        groups = np.cumsum(breaks) - 1
        sizes = np.bincount(groups) if len(at) else groups
        long = sizes[groups] >= MIN_WORDS - 2
        if kept.all() and long.all():
            starts = np.flatnonzero(breaks)
            return [(int(at[s]), int(at[s]) + int(n) + 2) for s, n in zip(starts, sizes)]
        at, names, groups = at[long], names[long], groups[long]
    return []


#: Odd factors that mix the numbers of three words into one; a clash only keeps a stretch that holds no run.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64).view(np.int64)


def find_runs(texts: list[str]) -> Iterator[tuple[list[bytes], list[Run]]]:
    """Words and runs of each text."""
    split = [text.encode().split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(sizes)
    numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    owners = np.repeat(np.arange(len(split)), sizes)
    found: list[list[Run]] = [[] for _ in split]
    for start, end in candidate_stretches(numbers, owners):
        owner = owners[start]
        found[owner] += runs_of(numbers[start:end].tolist(), start - int(ends[owner] - sizes[owner]))
    return zip(split, map(sorted, found))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return [word for word, keep in zip(words, kept) if keep]


def periodic_runs(documents: DataFrame, *, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every document row and its text without the repeats: ``doc, runs, collapsed``.

    ``runs`` is an array of ``start, length, period``, in words from 0, by start, then period; ``collapsed`` is
    the text's words, joined by spaces, without those that repeat a run's first period.  Words are runs of
    anything but ASCII white space.  Null and empty texts have no runs and an empty ``collapsed``; repeated
    rows repeat their result, and other columns are ignored.
    """

    def search(chunks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for rows in chunks:
            found = find_runs([text for _, text in rows])
            yield [(doc, [run._asdict() for run in runs], b" ".join(collapsed(words, runs)).decode()) for (doc, _), (words, runs) in zip(rows, found)]

    doc_type = documents.schema[doc_col].dataType.simpleString()
    return map_texts(documents.select(doc_col, text_col), search, f"doc {doc_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    rank = lambda run: F.struct((run["length"] / run["period"]).alias("periods"), (-run["start"]).alias("a"), (-run["period"]).alias("b"), run.alias("run"))
    found = periodic_runs(documents).withColumn("top", F.array_max(F.transform("runs", rank))["run"])
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        F.col("doc").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period", F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
