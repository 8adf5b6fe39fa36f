"""Mixing, packing, archives and learned scores."""

import os
import random
import struct
import zipfile
import zlib
from collections import defaultdict

import pytest
from pyarrow import fs

from bitext.llm import mixing, packing, toxicity, warc_zip


def test_water_filling_shares_what_full_sources_leave():
    assert mixing.water_fill([10, 100, 100], [5, 2, 1], 210, 3) == [30, 120, 60]
    assert mixing.water_fill([], [], 0, 3) == []


def test_mix_reaches_its_targets(documents):
    docs = documents([(i, "w " * (1 + i % 7), None, s) for i, s in enumerate(["a", "b", None] * 40)] + [(999, None, None, "empty")])
    taken, target = defaultdict(int), {}
    rows = mixing.mix_sizes(docs, (5, 2, 1)).collect()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
        assert r.taken <= 3 * r.size
    assert len(rows) == 121 and all(abs(n - t) <= 1 for (_, t), n in taken.items())
    assert mixing.mix_documents(docs, (5, 2, 1)).columns == docs.columns


def test_every_token_lies_in_one_piece(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents([(i, "some  text\n here. " * (i * 7)) for i in range(60)] + [(100, None)])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, capacity=64).collect():
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(sum(n for _, n in p) == total for (_, total), p in pieces.items()) and len(pieces) == 61
    for parts in (*pieces.values(), *sequences.values()):
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1]
    assert all(sum(n for _, n in p) <= 64 for p in sequences.values())


def test_archives_come_back(spark, tmp_path):
    big = "é" * 600
    pages = spark.createDataFrame([(1, "u", big), (2, None, big), (3, "x", None), (4, "x", "small"), (5, "x", "small")], "page_id long, url string, html string")
    found = warc_zip.read_packages(warc_zip.write_packages(pages, str(tmp_path / "out"))).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (1, 1200, "revisit", 2), (2, 1200, "response", None), (3, 0, "response", None), (4, 5, "response", None), (5, 5, "response", None)]


def test_large_file_directories(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as package:
        for name in "ab":
            package.writestr(name, name * 50)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "x.zip")) as file:
        assert [file.read_at(m.size, m.start) for m in warc_zip.members(file)] == [b"a" * 50, b"b" * 50]


@pytest.mark.parametrize("labelled", [True, False])
def test_toxic_words_are_learned(spark, documents, labelled):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(300)]
    insult = ["grumblefoot"]  # made up for the test
    texts = [rng.choices(words, k=60) for _ in range(200)]
    rows = [(i, " ".join(rng.sample(t + insult * 3 * (i % 2), 60 + 3 * (i % 2)))) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(150 if labelled else 0)], "doc_id long, toxic int")
    docs = documents([*rows, (900, None), (901, "")])
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(found) == 202
    if labelled:
        assert all(r.predicted == r.doc_id % 2 for r in found if 150 <= r.doc_id < 200)


def test_special_tokens_keep_their_ids(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = [f"a {s} b" for s in special] + [f"{s}{s}  x{s}" for s in special] + ["plain text", " two  blanks "]
    found = {r.doc_id: r for r in packing.pack_documents(documents(list(enumerate(texts))), path).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert (found[i].doc_tokens, found[i].ids_crc32) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))


def test_ids_are_those_of_the_tokenizer_and_each_word_is_merged_once():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, encoder = Tokenizer.from_str(definition), packing.Encoder(definition)
    signs = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x10000), 0x1F600, 0x20000)]
    texts = ["".join(f"a{c}1{c}{c}.{c} {c}b" for c in signs[i:i + 64]) for i in range(0, len(signs), 64)]
    texts += ["", " ", "it's  we'll 'sun\n\n\n x\t\r\n", "don't'll"]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    before = len(encoder.known)
    encoder.encode(["A grumblefoot, a grumblefoot. The grumblefoot!\nOne grumblefoot\nTwo"])
    assert sum("grumblefoot" in part for part in encoder.known) == 1 and len(encoder.known) > before


def test_columns_with_clashing_names_do_not_reach_the_scores(spark, documents):
    rows = [(i, "plain words here " + "grumblefoot " * 3 * (i % 2)) for i in range(60)]  # made up for the test
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    docs = documents(rows)
    extra = docs.selectExpr("*", "doc_id as id", "0 as toxic", "'x' as curve")
    scores = [sorted(map(tuple, toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels)).collect())) for d in (docs, extra)]
    assert scores[0] == scores[1]


def test_a_fixed_toxic_phrase_is_learned(spark, documents):
    """The phrase begins with a common word and always stands whole; it is made up for the test."""
    rng = random.Random(4)
    words = ["the", *("".join(rng.choices("abcdefghij", k=4)) for _ in range(200))]
    texts = [rng.choices(words, k=80) for _ in range(300)]
    for i in range(1, 300, 3):
        texts[i].insert(rng.randrange(80), "the grumblefoot")
    labels = spark.createDataFrame([(i, int(i % 3 == 1)) for i in range(200)], "doc_id long, toxic int")
    docs = documents([(i, " ".join(t)) for i, t in enumerate(texts)])
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all(r.predicted == (r.doc_id % 3 == 1) for r in found if r.doc_id >= 200)


def test_toxicity_of_empty_tables_and_odd_texts(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, None), (1, 0)], "doc_id long, toxic int")
    for rows in ([], [(1, None), (1, ""), (None, "one"), (2, "word " * 30_000)]):
        docs = documents(rows)
        found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
        assert len(found) == len(rows) and all(r.predicted == 0 for r in found)
