"""The text rules stated as plain walks over characters and words.

Tests compare the column expressions with these on every row of the test
tables.  No patterns are used, so a slip in a pattern cannot hide here too.
"""

from __future__ import annotations

import unicodedata
from itertools import groupby


def in_word(char):
    return char == "_" or unicodedata.category(char)[0] in "LN"


def runs(items, key=None):
    """Neighbours that agree in ``key``, as ``(key, list)``."""
    return [(k, list(group)) for k, group in groupby(items, key)]


def strip_text(text):
    if text is None:
        return None
    solid = [i for i, char in enumerate(text) if not char.isspace()]
    return text[solid[0]:solid[-1] + 1] if solid else ""


def strip_tags(text):
    if text is None:
        return None
    out, at = [], 0
    while at < len(text):
        end = text.find(">", at) if text[at] == "<" else -1
        if end > at + 1:
            at = end + 1
        else:
            out.append(text[at])
            at += 1
    return "".join(out)


def collapse_char_runs(text):
    if text is None:
        return None
    return "".join(char if len(run) > 3 and char != "\n" else "".join(run) for char, run in runs(text))


def collapse_word_runs(text):
    if text is None:
        return None
    out = []
    for is_word, chars in runs(text, in_word):
        part = "".join(chars)
        if is_word and out[-1:] == [" "] and out[-2:-1] == [part]:
            out.pop()
        else:
            out.append(part)
    return "".join(out)


def capitalize_sentences(text):
    if text is None:
        return None
    out, gap, after_stop = [], "", False
    for char in text:
        if after_stop and char.isspace():
            gap += char
            continue
        if after_stop and in_word(char):
            out.append(char.upper())
        else:
            out.append(gap + char)
        gap, after_stop = "", char in ".!?"
    return "".join(out) + gap


def clean(text, form="NFC"):
    if text is None:
        return None
    for step in (strip_text, strip_tags, collapse_char_runs, collapse_word_runs, capitalize_sentences):
        text = step(text)
    return unicodedata.normalize(form, text)


def spaced_words(text):
    """Runs of white space (True) and of word characters (False), everything
    else left out before runs are formed."""
    return runs((char for char in text if in_word(char) or char.isspace()), str.isspace)


def dedup_key(text):
    if text is None:
        return None
    return "".join(" " if space else "".join(run) for space, run in spaced_words(strip_text(text).lower()))


def word_count(text):
    return sum(not space for space, _ in spaced_words(text))


def numbers(text):
    return ["".join(run) for decimal, run in runs(text, str.isdecimal) if decimal]


def length_ratio(one, other):
    few, many = sorted((word_count(one), word_count(other)))
    return many / few if few else 0.0


def number_similarity(one, other):
    here, there = numbers(one), numbers(other)
    if not (here and there):
        return 1.0
    shared = [n for i, n in enumerate(here) if n in there and n not in here[:i]]
    return len(shared) / max(len(here), len(there))


def word_set(text):
    return frozenset("".join(run) for space, run in spaced_words(text.lower()) if not space)
