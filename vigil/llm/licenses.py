"""Find licence texts in files by matching statistics over a suffix automaton.

All licence templates are put into one generalised suffix automaton of words.
A file's words are streamed through it, which gives at each word the longest
run ending there that also stands in a template.  Runs that cannot grow are
matches.  Matches of four words or more that follow each other in the file and
in the same template, with small gaps, are chained to a span.  A licence is
reported if a span covers enough of its template, which is nearly all of a short
one.  Where spans of several templates overlap, the best covered one counts, and
a span that follows "not" does not.

Short phrases that name a licence are templates too; each place where one
stands in full counts, however short.

Words are runs of ASCII letters and digits and of any other characters beyond
ASCII; only A-Z are lower-cased.  Defined results: a null text is an empty
one, which has no words, places or labels.  Repeated rows are scanned alike.
An existing column ``license`` is replaced.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import ship_code

#: Phrases that name a licence by themselves.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Notices by which the licences are applied, as their publishers word them.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution.""",
    "gpl-3": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "gpl": ("is licensed under the GNU General Public License",
            "is licensed under the terms of the GNU General Public License"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "cc-by-nc": "licensed under a Creative Commons Attribution-NonCommercial",
    "cc-by": "licensed under a Creative Commons Attribution",
}
LONG, GAP, COVERED = 4, 8, 0.6
#: Words of a short template, and how much of it a span must cover.
SHORT, SHORT_COVERED = 20, 0.8
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().translate(_FOLD).split()


class LicenceAutomaton:
    """Generalised suffix automaton over the words of all templates and phrases."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]], phrases: dict[str, str]) -> None:
        self.templates = [(label, words_of(text)) for label, texts in templates.items()
                          for text in ([texts] if isinstance(texts, str) else texts)]
        self.phrases = [(label, words_of(text)) for label, text in phrases.items()]
        every = [words for _, words in self.templates + self.phrases]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for words in every for w in words}))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Where a state's strings end, as (template, word) pairs.
        self.ends: list[set[tuple[int, int]]] = [set()]
        for t, words in enumerate(every):
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, self.vocabulary[word])
                self.ends[state].add((t, at))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]
        #: Phrases that end with each state's strings: their number and length.
        self.named: list[list[tuple[int, int]]] = [[] for _ in self.link]
        whole = {self._walk(words): (p, len(words)) for p, (_, words) in enumerate(self.phrases)}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = [whole[state]] if state in whole else []
            self.named[state] = own + self.named[self.link[state]]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word`` whose longest string is one longer than that of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _walk(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][self.vocabulary[word]]
        return state

    def stream(self, ids: list[int], first: int, places: list, matches: list) -> None:
        """Run known words, the first at place ``first``, through the automaton.

        Adds to ``places`` where phrases start and which, and to ``matches`` the
        start, length and state of each long run that cannot grow.
        """
        state = length = 0
        for at, word in enumerate(ids, first):
            if word not in self.next[state] and length >= LONG:
                matches.append((at - length, length, state))
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            for phrase, size in self.named[state]:
                if length >= size:
                    places.append((at - size + 1, phrase))
        if length >= LONG:
            matches.append((first + len(ids) - length, length, state))

    def chains(self, matches: list) -> list[tuple[int, int, int, int]]:
        """Chain matches per template: template, first word, end, and words covered."""
        open_: dict[int, list[int]] = {}
        out = []
        for start, length, state in matches:
            for t in {t for t, _ in self.ends[state] if t < len(self.templates)}:
                ends = sorted(at + 1 for template, at in self.ends[state] if template == t)
                chain = open_.get(t)
                onward = [e for e in ends if chain and e > chain[3]]
                if chain and onward and start - chain[1] <= GAP:
                    new = start + length - max(start, chain[1])
                    open_[t] = [chain[0], start + length, chain[2] + min(new, onward[0] - chain[3]), onward[0]]
                else:
                    if chain:
                        out.append((t, *chain[:3]))
                    open_[t] = [start, start + length, length, ends[0]]
        return out + [(t, *chain[:3]) for t, chain in open_.items()]

    def scan(self, text: str) -> tuple:
        """Number of words, phrase places and labels, labels with templates, spans, and the best coverage."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        known = np.zeros(len(ids) + 2, np.int8)
        known[1:-1] = ids >= 0
        edges = np.flatnonzero(np.diff(known)).reshape(-1, 2)
        places: list[tuple[int, int]] = []
        matches: list[tuple[int, int, int]] = []
        for start, end in edges[edges[:, 1] - edges[:, 0] >= min(len(w) for _, w in self.phrases)].tolist():
            self.stream(ids[start:end].tolist(), start, places, matches)
        found, spans, best = [], [], 1.0 if places else 0.0
        for t, start, end, covered in self.chains(matches):
            label, template = self.templates[t]
            share = min(1.0, covered / len(template))
            best = max(best, share)
            enough = share >= (SHORT_COVERED if len(template) < SHORT else COVERED)
            if enough and not (start and words[start - 1] == b"not"):
                found.append({"label": label, "start": start, "stop": end, "covered": share})
        for span in sorted(found, key=lambda s: (-s["covered"], s["start"] - s["stop"], s["label"])):
            if all(span["stop"] <= s["start"] or s["stop"] <= span["start"] for s in spans):
                spans.append(span)
        base = {self.phrases[p][0] for _, p in places}
        return (len(words), sorted(start for start, _ in places), sorted(base),
                sorted(base | {s["label"] for s in spans}), spans, best)


RESULT = ("n_words long, places array<long>, base_labels array<string>, labels array<string>, "
          "spans array<struct<label:string,start:long,stop:long,covered:double>>, score double")


def scan_licenses(docs: DataFrame, text: str = "text", templates: dict[str, str | tuple[str, ...]] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Add a struct ``license``: phrase places, labels, spans of templates, and the best coverage.

    Spans count words from 0 and exclude their end.  ``base_labels`` come from
    phrases alone.  ``score`` is 1 if a phrase names a licence, else the largest
    covered share of a template.
    """
    ship_code(docs.sparkSession)
    templates, phrases = templates or TEMPLATES, phrases or PHRASES

    @F.pandas_udf(RESULT)
    def scan(column: pd.Series) -> pd.DataFrame:
        automaton = LicenceAutomaton(templates, phrases)
        rows = [automaton.scan(text or "") for text in column]
        return pd.DataFrame(rows, columns=["n_words", "places", "base_labels", "labels", "spans", "score"])

    return docs.withColumn("license", scan(F.col(text)))
