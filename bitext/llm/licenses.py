"""Licence texts and notices by template matching.

A template is the whole wording of a licence or of a notice in lower case, with
optional regions in square brackets, a choice of words as ``a|b`` and replaceable
regions as ``{n}``, which stands for up to ``n`` arbitrary words::

    licensed under the apache license [version {1} {1}]

It compiles to a token automaton that is run from every place where its first
word stands.  The mandatory words must match exactly and consecutively, apart
from those regions.  Optional wording is taken where present.  A text with one
altered term is not accepted; if it still opens like a known licence, it gets a
label that says no more than that, and a lower score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Short names of licences, found wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Whole wording of short public licences, from the grant to the disclaimer.
_AS_IS = "as|“as is|is”"
_BSD_TERMS = """redistribution and use in source and binary forms with or without modification are permitted
    provided that the following conditions are met
    [1|a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
    [2|b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
    disclaimer in the documentation and or other materials provided with the distribution"""
_BSD_NAMES = """[3|c] neither the name of {12} nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission"""
_BSD_DISCLAIMER = f"""this software is provided by {{12}} {_AS_IS} and any express or implied warranties including but not limited to the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{12}} be liable
    for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
    substitute goods or services loss of use data or profits or business interruption however caused and on any theory of
    liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use
    of this software even if advised of the possibility of such damage"""
LICENSE_TEXTS = {
    f"""permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
    files the software|“software” to deal in the software without restriction including without limitation the rights to use
    copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
    software is furnished to do so subject to the following conditions the above copyright notice and this permission notice
    [including the next paragraph] shall be included in all copies or substantial portions of the software the software is
    provided {_AS_IS} without warranty of any kind express or implied including but not limited to the warranties of
    merchantability fitness for a particular purpose and noninfringement in no event shall {{12}} be liable for any claim
    damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
    software or the use or other dealings in the software""": "mit-text",
    f"{_BSD_TERMS} {_BSD_DISCLAIMER}": "bsd-2-clause",
    f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_DISCLAIMER}": "bsd-3-clause",
    f"""permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
    provided that the above copyright notice and this permission notice appear in all copies the software is provided {_AS_IS}
    and {{12}} disclaims|disclaim all warranties with regard to this software including all implied warranties of merchantability
    and fitness in no event shall {{12}} be liable for any special direct indirect or consequential damages or any damages
    whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action
    arising out of or in connection with the use or performance of this software""": "isc-text",
}

#: Wording of public licence notices, and the licence each stands for.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the [terms of the] mit license": "mit-notice",
    "licensed under the gnu general public license [as published by the free software foundation] [either] version 3": "gpl-3.0",
    "licensed under the gnu general public license [as published by the free software foundation] [either] version 2": "gpl-2.0",
    "licensed under cc by nc [{1} 0]": "cc-by-nc",
    "licensed under cc by sa [{1} 0]": "cc-by-sa",
    "licensed under a creative commons attribution {3} license": "cc-by",
}

#: First clauses of licence texts.  What follows them may differ from the licence.
OPENINGS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-opening",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-opening",
}

#: Score of a text with an accepted licence or notice, of one that only opens like a
#: licence, and of one with a bare name.
NOTICE_SCORE, OPENING_SCORE, PHRASE_SCORE = 1.0, 0.75, 0.5

_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_LETTERS = np.ones(256, bool)
_LETTERS[:0x30] = _LETTERS[0x3A:0x61] = _LETTERS[0x7B:0x80] = False

BATCH = 256

NAMES = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


class Automaton:
    """States are positions in the template; ``steps[state]`` maps a word, or
    None for any word, to the next states."""

    def __init__(self, template: str) -> None:
        self.steps: list[dict[bytes | None, set[int]]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        for token in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.steps) - 1
            if token == "[":
                opened.append(here)
            elif token == "]":
                self.skips[opened.pop()].add(here)
            elif token[0] == "{":
                for _ in range(int(token[1:-1])):
                    self._add(None)
                for state in range(here, len(self.steps) - 1):
                    self.skips[state].add(len(self.steps) - 1)
            else:
                self._add(*token.encode().split(b"|"))

    def _add(self, *words: bytes | None) -> None:
        for word in words:
            self.steps[-1].setdefault(word, set()).add(len(self.steps))
        self.steps.append({})
        self.skips.append(set())

    def _reach(self, states: set[int]) -> set[int]:
        found, new = set(states), list(states)
        while new:
            for state in self.skips[new.pop()] - found:
                found.add(state)
                new.append(state)
        return found

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Does the template match ``words`` from place ``start`` on?"""
        states, end = self._reach({0}), len(self.steps) - 1
        while states and end not in states and start < len(words):
            word, start = words[start], start + 1
            states = self._reach({t for s in states for key in (word, None) for t in self.steps[s].get(key, ())})
        return end in states


def count_words(texts: list[bytes]) -> list[int]:
    """Words of each lower-cased text, counted over all texts at once."""
    inside = _LETTERS[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    begun = np.concatenate([[0], np.cumsum(inside[1:] & ~inside[:-1])])
    ends = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return np.diff(begun[ends]).tolist()


class Scanner:
    """Finds phrases, notices and openings.  Templates begin with one or two plain
    words, and automata start only where these stand."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str], openings: Mapping[str, str]) -> None:
        self.phrases = [(Automaton(p), label) for p, label in phrases.items()]
        self.notices = [(Automaton(p), label) for p, label in notices.items()]
        self.openings = [(Automaton(p), label) for p, label in openings.items()]
        leads = {re.match(r"[^\s\[\]{}]+(?: [^\s\[\]{}]+)?", p)[0] for p in (*phrases, *notices, *openings)}
        gap, letter = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+", rb"[0-9a-z\x80-\xff]"
        starts = b"|".join(gap.join(re.escape(w.encode()) for w in lead.split()) for lead in sorted(leads))
        self.starts = re.compile(b"(?<!" + letter + b")(?=(?:" + starts + b")(?!" + letter + b"))")

    def scan(self, text: bytes) -> tuple[list[int], set[str], set[str], set[str]]:
        """Places of phrases, their labels, and the labels of notices and of openings."""
        starts = [m.start() for m in self.starts.finditer(text)]
        if not starts:
            return [], set(), set(), set()
        found = list(_WORD.finditer(text))
        place = {m.start(): i for i, m in enumerate(found)}
        words = [m[0] for m in found]
        at = [place[s] for s in starts]
        named = [(i, label) for i in at for automaton, label in self.phrases if automaton.accepts(words, i)]
        noted, opened = ({label for i in at for automaton, label in known if automaton.accepts(words, i)} for known in (self.notices, self.openings))
        return [i for i, _ in named], {label for _, label in named}, noted, opened


def scan_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = LICENSE_TEXTS | NOTICES, openings: Mapping[str, str] = OPENINGS,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score``.

    Null and empty texts have no words, no labels and score 0.  Repeated rows
    are scanned each on its own."""
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices, openings)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = [(t or "").encode().lower() for t in part.column(1).to_pylist()]
                rows = []
                for n, (places, base, noted, opened) in zip(count_words(texts), map(scanner.scan, texts)):
                    score = NOTICE_SCORE if noted else OPENING_SCORE if opened else PHRASE_SCORE if base else 0.0
                    rows.append((n, len(places), min(places, default=None), max(places, default=None),
                                 ",".join(sorted(base)), ",".join(sorted(base | noted | opened)), score))
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], NAMES)

    schema = f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(doc_id, text).mapInArrow(scan, schema)
