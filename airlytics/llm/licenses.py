"""License scan: an exact set-similarity join of texts with license templates.

A template's words are ordered by how many documents of the corpus hold them, rarest
first. A block of text that holds a given share of them must hold one of the first few,
the template's prefix. So only the surroundings of prefix words are looked at, and there:

* length filter: a stretch with fewer words than must be shared is skipped;
* positional filter: a block whose first shared word is the template's i-th can share
  only those from the i-th on, which must be enough;
* every block that is left is verified by counting its shared words.

A block is any run of as many words as the template has, plus a quarter for additions.
Templates marked as phrases must stand in the text word by word; their prefix is one word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINED = 0.8
SLACK = 1.25
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool = False


class Match(NamedTuple):
    """A block of text that holds a template: its place, and how much of the template it shares."""

    label: str
    first: int
    words: int
    shared: int
    share: float
    phrase: bool


# Wording with which works state their license.
LICENSE_TEMPLATES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files to deal in the software without restriction"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                         "license at http www apache org licenses license 2 0"),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as "
                      "published by the free software foundation either version 3 of the license"),
    Template("gpl-2", "licensed under the gnu general public license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
)


def split_words(text: str) -> list[str]:
    """Words of a text: runs of letters A to Z (lower-cased), digits and characters beyond ASCII."""
    return _WORD.findall(text.translate(_UPPER))


class Matcher:
    """Finds templates in texts, given in how many documents each word occurs."""

    def __init__(self, templates: Sequence[Template], frequency: dict[str, int], contained: float = CONTAINED):
        self.templates = templates
        self.words = [split_words(t.text) for t in templates]
        self.sets = [frozenset(words) for words in self.words]
        self.needed = [len(s) if t.phrase else ceil(contained * len(s)) for t, s in zip(templates, self.sets)]
        # Prefix word -> templates that it can announce.
        self.prefixes: dict[str, list[int]] = defaultdict(list)
        for number, (words, needed) in enumerate(zip(self.sets, self.needed)):
            ranked = sorted(words, key=lambda word: (frequency.get(word, 0), word))
            for word in ranked[: len(ranked) - needed + 1]:
                self.prefixes[word].append(number)

    def find(self, text: str) -> tuple[int, list[Match]]:
        """Number of words of ``text``, and its matches in order of place."""
        words = split_words(text)
        announced: dict[int, list[int]] = defaultdict(list)
        for word in self.prefixes.keys() & set(words):
            places = [i for i, w in enumerate(words) if w == word]
            for number in self.prefixes[word]:
                announced[number] += places
        matches = []
        for number, places in announced.items():
            label, _, phrase = self.templates[number]
            for start, size, shared in (self._phrases if phrase else self._blocks)(words, number, sorted(places)):
                matches.append(Match(label, start, size, shared, shared / len(self.sets[number]), phrase))
        return len(words), sorted(matches, key=lambda match: (match.first, match.words, match.label))

    def _phrases(self, words: list[str], number: int, places: list[int]) -> Iterator[tuple[int, int, int]]:
        phrase = self.words[number]
        offsets = [i for i, word in enumerate(phrase) if number in self.prefixes.get(word, ())]
        for start in sorted({place - offset for place in places for offset in offsets}):
            if start >= 0 and words[start : start + len(phrase)] == phrase:
                yield start, len(phrase), len(self.sets[number])

    def _blocks(self, words: list[str], number: int, places: list[int]) -> Iterator[tuple[int, int, int]]:
        """The best block of every stretch around prefix words, if it holds enough of the template."""
        template, needed = self.sets[number], self.needed[number]
        size = int(SLACK * len(self.words[number]))
        first = 0
        for last in range(len(places)):
            if last + 1 < len(places) and places[last + 1] - places[last] < 2 * size:
                continue
            start, end = max(0, places[first] - size + 1), min(len(words), places[last] + size)
            first = last + 1
            shared = [i for i in range(start, end) if words[i] in template]
            if len(shared) < needed:
                continue
            held: Counter = Counter()
            best, tail = (0, 0, 0), 0
            for head, place in enumerate(shared):
                held[words[place]] += 1
                while place - shared[tail] >= size:
                    held[words[shared[tail]]] -= 1
                    if not held[words[shared[tail]]]:
                        del held[words[shared[tail]]]
                    tail += 1
                # Of equally good blocks the first.
                best = max(best, (len(held), -shared[tail], place))
            if best[0] >= needed:
                yield -best[1], best[2] + best[1] + 1, best[0]


def best_matches(matches: list[Match]) -> list[Match]:
    """All phrases, and of blocks that overlap only that with the largest share.

    Licenses of one family differ by a word or two, so the text of one nearly holds the others.
    """
    kept: list[Match] = []
    for match in sorted((m for m in matches if not m.phrase), key=lambda m: (-m.share, -m.shared)):
        if all(match.first >= k.first + k.words or k.first >= match.first + match.words for k in kept):
            kept.append(match)
    return [m for m in matches if m.phrase or m in kept]


def word_frequencies(docs: DataFrame, templates: Sequence[Template]) -> dict[str, int]:
    """In how many texts each word of the templates occurs: at most one number per such word."""
    asked = F.array(*[F.lit(word) for word in sorted({w for t in templates for w in split_words(t.text)})])
    held = F.array_intersect(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), asked)
    counted = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    return {row.word: row["count"] for row in counted.collect()}


def license_matches(docs: DataFrame, templates: Sequence[Template] = LICENSE_TEMPLATES,
                    contained: float = CONTAINED) -> Callable[[Column], Column]:
    """A column function from texts to their licenses: n_words, and matches in order of place.

    A match has label, first (number of its first word, from 0), words, shared and share (the
    template's distinct words that it holds) and phrase; see :func:`best_matches`. ``docs`` provides the word frequencies, which decide
    how fast templates are found but not which. Null and empty texts have no words and no matches.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(Matcher(templates, word_frequencies(docs, templates), contained))

    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [matcher.value.find(text or "") for text in texts]
        return pd.DataFrame({"n_words": [n for n, _ in found], "matches": [best_matches(m) for _, m in found]})

    kind = "array<struct<label: string, first: bigint, words: bigint, shared: bigint, share: double, phrase: boolean>>"
    return F.pandas_udf(scan, f"n_words bigint, matches {kind}").asNondeterministic()
