"""Cost-balanced packing of tokenised documents into training sequences.

A training step lasts as long as its dearest sequence, and attention makes a
long document dearer than several short ones of the same total length.  A
piece of ``n`` tokens is taken to cost ``n + n * n / capacity``.  Documents are
cut into full sequences and a remainder; remainders are dealt in descending
length, each to the sequence of least cost that still has room for it.  One
that fits nowhere is cut to fill the roomiest sequences, so a group of
documents wastes less than one sequence.

Each task tokenises and packs its own stretch of the table in groups of about
a million tokens: no shuffle, and memory holds one group.  Sequence ids start
with the number of the task's partition, so a rerun task repeats them.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
import zlib
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

if TYPE_CHECKING:
    from tokenizers import Tokenizer

GROUP_TOKENS = 1 << 20
CACHED_CHARACTERS = 6_000_000
BATCH = 128

Piece = tuple[int, int, int, int, int]


def _characters(*kinds: str) -> str:
    """Pattern ranges of the first 2^16 characters whose Unicode category begins with one of ``kinds``."""
    codes = (c for c in range(1 << 16) if unicodedata.category(chr(c)).startswith(kinds))
    runs = [[c for _, c in run] for _, run in groupby(enumerate(codes), lambda x: x[1] - x[0])]
    return "".join(f"\\u{r[0]:04x}-\\u{r[-1]:04x}" for r in runs)


class PartIds(dict):
    """Ids of the parts into which byte-level tokenizers cut a text before they merge
    bytes, remembered."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.merge, self.characters = tokenizer.model.tokenize, 0
        # A printable character stands for each byte.
        shown, others = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}, count(0x100)
        self.bytes = "".join(chr(b if b in shown else next(others)) for b in range(0x100))

    def __missing__(self, part: str) -> bytes:
        self.characters += len(part)
        tokens = self.merge(charmap_decode(part.encode(), "strict", self.bytes)[0])
        ids = self[part] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids


class Encoder:
    """Token ids of texts by a tokenizer of the ``tokenizers`` library.

    Byte-level tokenizers cut a text into words, numbers, signs and white space and
    never join two of these.  Their ids are looked up part by part, and each distinct
    part is encoded once while it is remembered.  Texts with special tokens, with
    unassigned characters or with some beyond the first 2^16 are encoded as a whole."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        rules = (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True), spec.get("normalizer"), spec["model"].get("type"))
        self.by_part = rules == ("ByteLevel", False, True, None, "BPE")
        letter, digit, space = _characters("L"), _characters("N"), r"\t-\r\x85" + _characters("Z")
        self.parts = re.compile(
            rf" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digit}]+| ?[^{space}{letter}{digit}]+|[{space}]+(?![^{space}])|[{space}]+")
        self.unknown = re.compile(rf"[{_characters('Cn')}\U00010000-\U0010ffff]")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = PartIds(self.tokenizer)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.known.characters > CACHED_CHARACTERS:
            self.known = PartIds(self.tokenizer)
        return [self._by_part(t) if self._is_plain(t) else self._whole(t) for t in texts]

    def _is_plain(self, text: str) -> bool:
        return self.by_part and (text.isascii() or not self.unknown.search(text)) and not any(s in text for s in self.special)

    def _by_part(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.parts.findall(text))), "<u4")

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def deal(lengths: list[int], capacity: int) -> Iterator[Piece]:
    """(document, start, length, sequence, offset) of every piece; documents
    and sequences are counted from 0."""
    full = 0
    rest = []
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            yield doc, start, capacity, full, 0
            full += 1
        if n % capacity:
            rest.append((n % capacity, doc, n - n % capacity))
    open_ones = -(-sum(r[0] for r in rest) // capacity)
    room, cost = np.full(open_ones, capacity), np.zeros(open_ones)
    for n, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while n:
            fits = room >= n
            k = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            take = min(n, int(room[k]))
            yield doc, start, take, full + k, capacity - int(room[k])
            room[k] -= take
            cost[k] += take + take * take / capacity
            n, start = n - take, start + take


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a tokenizer file; it is read here and sent to
    the tasks.  Every document ends with ``end_id``; null and empty texts are
    that id alone.  Repeated rows are packed each on its own."""
    definition = Path(tokenizer).read_text(encoding="utf-8")
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        base = TaskContext.get().partitionId() << 40
        used = 0

        def packed(group: list[tuple[object, np.ndarray]], kind: pa.DataType) -> pa.RecordBatch:
            nonlocal used
            rows = []
            for doc, start, n, sequence, offset in deal([len(ids) for _, ids in group], capacity):
                key, ids = group[doc]
                rows.append((key, start, n, zlib.crc32(ids[start:start + n]), len(ids), base + used + sequence, offset))
            used = max(r[5] for r in rows) - base + 1
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1:]]], names)

        group: list[tuple[object, np.ndarray]] = []
        tokens = 0
        kind = pa.null()
        for batch in batches:
            kind = batch.schema.field(0).type
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    group.append((key, np.append(ids, np.uint32(end_id))))
                    tokens += len(group[-1][1])
                if tokens >= GROUP_TOKENS:
                    yield packed(group, kind)
                    group, tokens = [], 0
        if group:
            yield packed(group, kind)

    schema = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names[1:])
    return docs.select(doc_id, text).mapInArrow(pack, schema)
