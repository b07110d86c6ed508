"""Find licence notices in texts by an exact set-similarity join with templates.

A template matches a block of text if the block holds most of its different
words. A block is any run of as many words as the template has, so notices are
found wherever they stand, also with some words changed.

Every block that matches must hold one of the template's rarest words. So the
words of all templates are counted over the whole corpus and put in one order
from rare to common. Few texts have a word of such a prefix, and only those
are looked at more closely: first whether enough words of the template can be
left, at last by counting them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkit.llm.words import words

_SPANS = "array<struct<label: string, start: int, end: int, containment: double, exact: boolean>>"


@dataclass(frozen=True)
class Template:
    """A licence's wording. ``exact`` ones are phrases, found only word for word."""

    label: str
    text: str
    exact: bool = False


#: Usual notices of common licences, as their publishers word them.
NOTICES = [
    Template("mit", "Released under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
             "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
             "the following conditions are met"),
    Template("gpl", "licensed under the GNU General Public License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
             "Public License as published by the Free Software Foundation"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
]


@dataclass(frozen=True)
class _Wanted:
    """A template as the scan uses it; its different words are numbered from rare to common."""

    label: str
    sequence: np.ndarray
    words: np.ndarray
    least: int  # so many different words must be in a block
    exact: bool

    @property
    def prefix(self) -> np.ndarray:
        return self.words[: len(self.words) - self.least + 1]


def _count_words(docs: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """How often the corpus has each word."""
    number = {w: n for n, w in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = [n for n in map(number.get, words(text)) if n is not None]
                if found:
                    total += np.bincount(found, minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(vocabulary)), "n": total})

    counts = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def _different_words(places: np.ndarray, found: np.ndarray, size: int, n_blocks: int) -> np.ndarray:
    """How many different words each block of ``size`` words has, by its start, of words ``found`` at ``places``."""
    order = np.lexsort((places, found))
    at, word = places[order], found[order]
    before = np.full(len(at), -1)  # where the same word stood last; blocks that start up to there count it already
    same = word[1:] == word[:-1]
    before[1:][same] = at[:-1][same]
    change = np.zeros(n_blocks + 1, dtype=np.int64)
    first, last = np.maximum(before, at - size) + 1, np.minimum(at, n_blocks - 1)
    some = first <= last
    np.add.at(change, first[some], 1)
    np.add.at(change, last[some] + 1, -1)
    return np.cumsum(change[:-1])


def _matches(template: _Wanted, places: np.ndarray, found: np.ndarray, n_words: int) -> list[dict]:
    """Where ``template`` matches a text, given the places of all templates' words; overlapping blocks are one match."""
    size = len(template.sequence)
    if n_words < template.least or not np.isin(found, template.prefix).any():
        return []
    n_blocks = max(1, n_words - size + 1)
    own = np.isin(found, template.words)
    if own.sum() < template.least:
        return []
    places, found = places[own], found[own]
    count = _different_words(places, found, size, n_blocks)
    starts = np.flatnonzero(count >= template.least)
    if template.exact:
        text = np.full(n_words + size, -1)
        text[places] = found
        starts = starts[(text[starts[:, None] + np.arange(size)] == template.sequence).all(axis=1)]
        groups = starts[:, None]
    else:
        groups = np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1)
    return [
        {"label": template.label, "start": int(g[0]), "end": int(min(n_words, g[-1] + size)), "containment": float(count[g].max() / len(template.words)), "exact": template.exact}
        for g in groups if len(g)
    ]


def scan_licenses(docs: DataFrame, templates: list[Template] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Find all places of each text that match a template: ``doc_id, n_words, matches``.

    A match says from which word (counted from 0) up to which it reaches, and how
    much of the template its best block holds, ``containment`` at least. Texts
    shorter than a template are one block. A phrase has a match for each place
    where its words stand one after the other.

    Words are runs of ASCII letters, digits and whatever lies beyond ASCII, in
    lower case. NULL and empty texts have none and match nothing, nor do templates
    without words. Every row has its own result, also if it repeats a doc_id.
    """
    sequences = [(t, words(t.text.encode())) for t in templates]
    vocabulary = sorted({w for _, s in sequences for w in s})
    order = np.argsort(_count_words(docs, vocabulary), kind="stable")
    rank = {vocabulary[n]: place for place, n in enumerate(order.tolist())}
    wanted = []
    for template, sequence in sequences:
        if sequence:
            ranks = np.array([rank[w] for w in sequence])
            different = np.unique(ranks)
            least = len(different) if template.exact else math.ceil(containment * len(different) - 1e-9)
            wanted.append(_Wanted(template.label, ranks, different, least, template.exact))
    prefixes = {n for t in wanted for n in t.prefix.tolist()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, matches = [], []
            for text in batch["text"].to_pylist():
                ranks = [*map(rank.get, words(text))]
                sizes.append(len(ranks))
                if prefixes.isdisjoint(ranks):
                    matches.append([])
                    continue
                ranks = np.array([-1 if r is None else r for r in ranks])
                places = np.flatnonzero(ranks >= 0)
                matches.append([m for t in wanted for m in _matches(t, places, ranks[places], len(ranks))])
            spans = pa.struct({"label": pa.string(), "start": pa.int32(), "end": pa.int32(), "containment": pa.float64(), "exact": pa.bool_()})
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()), "matches": pa.array(matches, pa.list_(spans))})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scan, f"doc_id long, n_words long, matches {_SPANS}")
