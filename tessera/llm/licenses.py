"""License notices: template mark-up compiled into token automata."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import NOT_ALNUM, Words, run_keys, slices, words_of

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and "
    "the following disclaimer in the documentation and or other materials provided with the distribution ")
_BSD_DISCLAIMER = (
    "this software is provided by {8} as is and any express or implied warranties including but not limited to the implied warranties "
    "of merchantability and fitness for a particular purpose are disclaimed in no event shall {8} be liable for any direct indirect "
    "incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services "
    "loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict "
    "liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the "
    "possibility of such damage")
_GNU_TERMS = (
    "[is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability "
    "or fitness for a particular purpose]")

#: Whole license texts, standard file headers and one-line notices, by label. ``[...]`` may
#: be missing; ``{n}`` stands for 1 to n words. Texts begin at their first telling word.
TEMPLATES = {
    "apache-2": [
        "licensed under the apache license version 2 [0] [the license]",
        "licensed to {6} under one or more contributor license agreements [see the notice file distributed with this work for "
        "additional information regarding copyright ownership] {6} licenses this file to you under the apache license version 2 0"],
    "bsd-2-clause": [_BSD_CONDITIONS + _BSD_DISCLAIMER],
    "bsd-3-clause": [
        _BSD_CONDITIONS + "[3] neither the name of {8} nor the names of [its] [other] contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission " + _BSD_DISCLAIMER],
    "cc-by": ["licensed under [a] [the] creative commons attribution {2} [international] license"],
    "cc-by-nc": ["licensed under cc by nc {2}"],
    "gpl": [
        "licensed under the gnu general public license [version {1}]",
        "free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
        "free software foundation either version {1} of the license or at your option any later version [{4}] " + _GNU_TERMS],
    "isc": [
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies the software is provided as is and {4} "
        "disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no "
        "event shall {4} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from "
        "loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in "
        "connection with the use or performance of this software"],
    "lgpl": [
        "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
        "published by the free software foundation either version {1} [{1}] of the license or at your option any later version [{4}] "
        "[is distributed in the hope that it will be useful] [but without any warranty]"],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
        "so subject to the following conditions the above copyright notice and this permission notice [including the next paragraph] "
        "shall be included in all copies or substantial portions of the software the software is provided as is without warranty of any "
        "kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and "
        "noninfringement in no event shall the {6} be liable for any claim damages or other liability whether in an action of contract "
        "tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"],
    "mpl-2": [
        "source code form is subject to the terms of the mozilla public license v 2 0 [if a copy of the mpl was not distributed with "
        "this file you can obtain one at]"],
    "unlicense": ["free and unencumbered software released into the public domain"],
}


class Automaton:
    """States between a template's tokens: which word leads where, and what may be skipped.

    Wording outside brackets and braces is mandatory and must match exactly.
    """

    def __init__(self, template: str):
        self.steps: list[int | None] = []  # a word's key, or None for any word
        self.skips: dict[int, set[int]] = {}
        opened = []
        for token in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]]+", template):
            at = len(self.steps)
            if token == "[":
                opened.append(at)
            elif token == "]":
                self.skips.setdefault(opened.pop(), set()).add(at)
            elif token[0] == "{":
                count = int(token[1:-1])
                for n in range(count):
                    self.steps.append(None)
                    if n:
                        self.skips.setdefault(at + n, set()).add(at + count)
            else:
                self.steps.append(int(words_of(pa.array([token]), NOT_ALNUM, lower=True).key[0]))
        self.first = {self.steps[i] for i in self._reached({0}) if i < len(self.steps)}

    def _reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for further in self.skips.get(todo.pop(), ()):
                if further not in states:
                    states.add(further)
                    todo.append(further)
        return states

    def accepts(self, keys: np.ndarray) -> bool:
        """Whether the words match the whole template from the first word on."""
        states = self._reached({0})
        for key in keys:
            if len(self.steps) in states:
                return True
            states = self._reached({i + 1 for i in states if i < len(self.steps) and self.steps[i] in (None, int(key))})
            if not states:
                return False
        return len(self.steps) in states


def _phrase_places(words: Words, phrase: str) -> np.ndarray:
    """First words of all places where the phrase's words stand together in one text."""
    wanted = words_of(pa.array([phrase]), NOT_ALNUM, lower=True).key
    at = words.runs(len(wanted)) == run_keys(wanted, len(wanted))[0] if len(words.key) >= len(wanted) else np.zeros(0, bool)
    return np.flatnonzero(at & words.fits(len(wanted)))


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Which licenses each text names (``phrases``) or quotes (``templates``).

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. Returns
    id_column, n_words, n_base (places of any phrase), first_word and last_word (where the
    first and last of them start, from 0), base_labels, labels (with the templates' too;
    both sorted and joined by commas) and score: 1 if a template's whole mandatory wording
    was found, 0.5 if only phrases were, else 0.

    Null and blank texts have no words, no labels and score 0. Every row is searched by
    itself and whole. Other columns are not read, whatever their names.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openings: dict[int, list[tuple[str, Automaton]]] = {}
        for label, automaton in [(label, Automaton(template)) for label, some in templates.items() for template in some]:
            for key in automaton.first:
                openings.setdefault(key, []).append((label, automaton))
        opening_keys = np.array(list(openings), np.uint64)
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), NOT_ALNUM, lower=True)
                count = part.num_rows
                base, found = [set() for _ in range(count)], [set() for _ in range(count)]
                places = []
                for label, phrase in phrases.items():
                    at = _phrase_places(words, phrase)
                    places.append(at)
                    for text in np.unique(words.text[at]):
                        base[text].add(label)
                for at in np.flatnonzero(np.isin(words.key, opening_keys)):
                    text = words.text[at]
                    for label, automaton in openings[int(words.key[at])]:
                        end = min(words.first[text + 1], at + len(automaton.steps))
                        if label not in found[text] and automaton.accepts(words.key[at:end]):
                            found[text].add(label)
                at = np.sort(np.concatenate(places))
                n_base = np.bincount(words.text[at], minlength=count)
                edge = np.concatenate([[0], np.cumsum(n_base)])
                place = np.append(words.place()[at], 0)
                ends = [pa.array(np.where(n_base > 0, place[e], 0), mask=n_base == 0) for e in (edge[:-1], np.maximum(edge[1:] - 1, 0))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(words.counts()), pa.array(n_base), *ends,
                     pa.array([",".join(sorted(x)) for x in base], pa.string()),
                     pa.array([",".join(sorted(x | y)) for x, y in zip(base, found)], pa.string()),
                     pa.array([1.0 if y else 0.5 if x else 0.0 for x, y in zip(base, found)], pa.float64())],
                    ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    return texts.mapInArrow(search, "id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                    "base_labels string, labels string, score double").withColumnRenamed("id", id_column)
