"""Finding licence notices in documents.

Short phrases name a licence wherever they stand. Notices that were cut,
joined or edited are found as well: all templates are in one suffix
automaton, a document's words are read through it once, and matches that
follow each other in the document and in a template are chained until they
cover enough of it. Related licences differ in single words only: where their
notices overlap, the one that the document is closest to counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.automaton import SuffixAutomaton
from qalens.llm.words import letter_words, texts_of

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# The paragraphs of common licence notices, or their opening words; each is enough to tell the licence.
TEMPLATES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the "
        "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors "
        "or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or "
        "otherwise, arising from, out of or in connection with the software or the use or other dealings in the software",
    ],
    "apache-2": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an as is basis, without warranties or conditions of any kind, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties, "
        "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, "
        "special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or "
        "services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, "
        "whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use "
        "of this software, even if advised of the possibility of such damage",
    ],
    "gpl-3": ["licensed under the GNU General Public License, version 3"],
    "gpl": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied "
        "warranty of merchantability or fitness for a particular purpose. See the GNU General Public License for more details",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "lgpl": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation",
        "This library is distributed in the hope that it will be useful, but without any warranty; without even the implied "
        "warranty of merchantability or fitness for a particular purpose. See the GNU Lesser General Public License for more details",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
    ],
    "agpl": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied "
        "warranty of merchantability or fitness for a particular purpose. See the GNU Affero General Public License for more details",
        "You should have received a copy of the GNU Affero General Public License along with this program",
    ],
    "cc-by-nc": [
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "creativecommons.org/licenses/by-nc/4.0",
    ],
    "all-rights-reserved": ["all rights reserved"],
}
LEAST_MATCH = 3  # words in a row that count as part of a template
LARGEST_GAP = 6  # words between two such parts in a document
LEAST_COVER = 0.8  # share of a template that makes a notice


class NoticeMatcher:
    """Phrases and templates in one automaton, with the places of every stored substring."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES):
        paragraphs = [(text, label) for label, texts in templates.items() for text in texts]
        texts = [*phrases, *(text for text, _ in paragraphs)]
        self.labels = [*phrases.values(), *(label for _, label in paragraphs)]
        self.n_phrases = len(phrases)
        items = [letter_words(t.encode()) for t in texts]
        self.lengths = [len(words) for words in items]
        self.least = min([LEAST_MATCH, *filter(None, self.lengths[: self.n_phrases])])
        self.automaton = SuffixAutomaton(items)
        self.places: dict[int, list[tuple[int, int]]] = {}  # state -> (template, where its words end there)
        for item in range(self.n_phrases, len(items)):
            for position, state, _ in self.automaton.matches(items[item]):
                while self.automaton.length[state] >= LEAST_MATCH:
                    self.places.setdefault(state, []).append((item, position + 1))
                    state = self.automaton.link[state]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Phrases as (start, label), and notices as (start, end, label, share of the template)."""
        phrases, parts = [], []
        matches = list(self.automaton.matches(words, self.least))
        for i, (position, state, length) in enumerate(matches):
            for size, item in self.automaton.whole.get(state, ()):
                if item < self.n_phrases and size <= length:
                    phrases.append((position + 1 - size, self.labels[item]))
            grows = i + 1 < len(matches) and matches[i + 1][0] == position + 1 and matches[i + 1][2] == length + 1
            if not grows and length >= LEAST_MATCH:
                parts += [(item, position + 1 - length, position + 1, end) for item, end in self.places.get(state, ())]
        return phrases, self._chained(sorted(parts))

    def _chained(self, parts: list[tuple[int, int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Join parts of one template that follow each other here and there; keep chains that cover enough."""
        notices, chains = [], {}
        for item, start, end, template_end in parts:
            chain = chains.get(item)  # start, end, end in the template, words covered
            template_start = template_end - (end - start)
            if chain and 0 <= start - chain[1] <= LARGEST_GAP and template_start >= chain[2]:
                chains[item] = (chain[0], end, template_end, chain[3] + end - start)
            else:
                notices.append((item, chain))
                chains[item] = (start, end, template_end, end - start)
        notices += chains.items()
        found = sorted((c[0], c[1], i, c[3]) for i, c in notices if c and c[3] >= LEAST_COVER * self.lengths[i])
        return [(start, end, self.labels[item], covered / self.lengths[item]) for start, end, item, covered in self._closest(found)]

    def _closest(self, notices: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        """Of notices that overlap and name different licences, those with the fewest words added or missing."""
        def nearness(notice: tuple[int, int, int, int]) -> float:
            start, end, item, covered = notice
            return covered / (self.lengths[item] + end - start - covered)

        kept: list[tuple[int, int, int, int]] = []
        for notice in notices:
            while kept and notice[0] < kept[-1][1] and self.labels[notice[2]] != self.labels[kept[-1][2]]:
                if nearness(notice) <= nearness(kept[-1]):
                    break
                kept.pop()
            else:
                kept.append(notice)
        return kept


def find_licences(docs: DataFrame, *, text_col: str = "text", matcher: NoticeMatcher | None = None) -> DataFrame:
    """Add ``licence``: n_words, phrases (start, label) and notices (start, end, label, share).

    Places count words from 0. Words are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case; a null text has none. A
    column named ``licence`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(matcher or NoticeMatcher())
    phrase = pa.struct([("start", pa.int64()), ("label", pa.string())])
    notice = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())])
    kind = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(phrase)), ("notices", pa.list_(notice))])

    @F.arrow_udf("struct<n_words:long,phrases:array<struct<start:long,label:string>>,"
                 "notices:array<struct<start:long,end:long,label:string,share:double>>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in texts_of(batch):
                words = letter_words(text)
                phrases, notices = shared.value.find(words)
                rows.append({"n_words": len(words),
                             "phrases": [dict(zip(("start", "label"), p, strict=True)) for p in phrases],
                             "notices": [dict(zip(("start", "end", "label", "share"), n, strict=True)) for n in notices]})
            yield pa.array(rows, kind)

    return docs.withColumn("licence", scan(F.col(text_col)))
