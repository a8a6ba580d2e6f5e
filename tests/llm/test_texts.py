"""Corpus operators over texts, against brute-force versions on small rows that the tests build."""

import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import byte_bpe, lattice_lm, licenses, minhash, packing, passages, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RNG = random.Random(7)


def prose(n):
    """Made-up words."""
    return " ".join("".join(RNG.choice(["ta", "ri", "mo", "sel", "üb", "nk"]) for _ in range(RNG.randint(1, 4))) for _ in range(n))


BASE = prose(300)
EDITED = BASE.split()[:140] + ["changed"] + BASE.split()[141:]
SHARED = prose(60)
TEXTS = [BASE, BASE, " ".join(EDITED), prose(300), None, "", "  ", "a", prose(90) + "\n" + SHARED, prose(90) + "\n" + SHARED + "\n" + prose(80), prose(4000), "naïve ß 漢字   x\tý\r\n<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    """One row for each text, a row without an id, and a column whose name operators use themselves."""
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, BASE, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3).persist()


def test_byte_pair_codes_equal_tiktoken(spark, docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks)
    got = {r.doc_id: r.ids for r in encoded.collect() if r.doc_id is not None}
    assert got == {i: known.encode_ordinary(text or "") for i, text in enumerate(TEXTS)}
    back = {r.doc_id: r.text for r in byte_bpe.decode(encoded, ranks).collect() if r.doc_id is not None}
    assert back == {i: text or "" for i, text in enumerate(TEXTS)}


def test_perfect_hash_gives_each_key_its_id():
    ids = {str(i).encode() * (i % 3 + 1): i for i in range(2000)}
    table = byte_bpe.PerfectHash(ids)
    assert table.get([*ids, b"none", b""]) == [*ids.values(), -1, -1]
    assert byte_bpe.PerfectHash({}).get([b"a"]) == [-1]


def test_packing_places_every_piece_once(spark, docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    rows = packing.pack_documents(docs, open(path).read(), capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    want = set()
    for i, text in [*enumerate(TEXTS), (None, BASE)]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want |= {(i, at // 256, at, len(ids[at : at + 256]), zlib.crc32(np.array(ids[at : at + 256], np.uint32).tobytes())) for at in range(0, len(ids), 256)}
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        ends = np.cumsum([n for _, n in sorted(places)]).tolist()
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_bins_are_as_full_as_can_be():
    assert packing.fill({5: 3, 4: 1, 3: 2}, 14) == {5: 2, 4: 1}
    assert sum(times for times, _ in packing.plan_bins({6: 10, 5: 10, 4: 10, 5 + 5: 5}, 10)) == 20
    assert packing.plan_bins({}, 10) == []


def test_near_duplicate_classes(spark, docs):
    got = {r.doc_id: (r.class_id, r.copies) for r in minhash.near_duplicates(docs).collect()}
    assert [got[i] for i in range(8)] == [(0, 3), (0, 3), (0, 3), (3, 1), (4, 2), (4, 2), (6, 1), (7, 1)]
    assert len(got) == len(TEXTS)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 200).astype(np.uint64)
    a = rng.uniform(0.2, 3, 200)
    b = np.where(rng.random(200) < 0.5, a, rng.uniform(0.2, 3, 200))
    found = minhash.signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 200), 3, 4096)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04
    assert np.isinf(found[2]).all()


def test_repeated_passages_and_their_cut(spark, docs):
    found = passages.repeated_passages(docs)
    got = {(r.doc_id, r.source_id): (r.start, r.end) for r in found.collect()}
    assert got == {(1, 0): (0, 300), (2, 0): (0, 300), (9, 8): (90, 150)}
    cut = {r.doc_id: r.text for r in passages.cut_passages(docs, found).collect() if r.doc_id is not None}
    assert cut[1] == cut[2] == "" and SHARED not in cut[9] and cut[8] == TEXTS[8] and len(cut[9].split()) == 170
    assert {i: cut[i] for i in cut if i not in (1, 2, 9)} == {i: t for i, t in enumerate(TEXTS) if i not in (1, 2, 9)}


def uncut(spark, texts):
    """Which words each text keeps after its repeated passages are cut."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = passages.cut_passages(docs, passages.repeated_passages(docs)).collect()
    return [r.text.split() for r in sorted(cut)]


@pytest.mark.parametrize("every", [5, 9, 10, 15])
def test_passages_with_edits_are_found(spark, every):
    copies = []
    originals = [prose(50).split() for _ in range(200)]
    for words in originals:
        copies.append([f"edit{i}" if i % every == every - 1 and i < 49 else word for i, word in enumerate(words)])
    kept = uncut(spark, [f"{prose(40)} {' '.join(words)} {prose(40)}" for words in originals + copies])
    assert sum(len(words) <= 82 for words in kept[200:]) >= 190
    assert all(len(words) == 130 for words in kept[:200])


def test_passages_of_common_parts_are_found(spark):
    parts = [(prose(size), prose(size)) for size in range(30, 50) for _ in range(5)]
    single = [f"{prose(30)} {part} {prose(30)}" for pair in parts for part in pair]
    whole = [f"{prose(30)} {one} {other} {prose(30)}" for _ in range(2) for one, other in parts]
    kept = uncut(spark, single + whole)
    assert all(len(words) <= 62 for words in kept[-len(parts) :])


def test_every_copy_within_a_document_is_found(spark):
    row = " ".join(["same"] * 900)
    kept = uncut(spark, [f"{prose(70)} {SHARED} {prose(70)} {row}", f"{SHARED} {prose(70)} {SHARED} {prose(70)} {SHARED}", f"{prose(70)} {row} {row}"])
    assert [len(words) for words in kept[1:]] == [140, 70]


def test_licence_phrases_against_words(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "all RIGHTS\nreserved! All rights, reserved", "ccc by cc byx", "GNU General Public License, version 3", "SPDX-License-Identifier: MIT", None]
    rows = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for _, r in sorted(rows.items())] == [
        (7, 1, 2, 2, "cc-by"), (6, 2, 0, 3, "reserved"), (4, 0, None, None, ""), (6, 1, 1, 1, "gpl"), (4, 0, None, None, ""), (0, 0, None, None, "")]
    assert rows[0].labels == "cc-by,cc-by-nc" and rows[4].labels == "mit" and rows[2].labels == ""


@pytest.mark.parametrize("text, label", [
    ("(c) 1998 Acme", "copyright"),
    ("© 1998 Acme", "copyright"),
    ("distributed subject to the MIT license", "mit"),
    ("licensed under the\n  Apache License", "apache"),
    ("released into the public\r\ndomain", "public-domain"),
    ("available under the GNU General\nPublic License", "gpl"),
    ("see the CC\nBY-SA", "cc-by-sa"),
])
def test_licence_notices_in_all_their_forms(text, label):
    found = licenses.Scanner(licenses.signature_rules()).places(text.lower().encode())
    assert label in {place.rule.label for place in found}


@pytest.mark.parametrize("text,labels", [
    ("License: MIT", {"mit"}),
    ("the MIT license", {"mit"}),
    ("MPL 2.0", {"mpl"}),
    ("under the Unlicense", {"unlicense"}),
    ("you can see MIT from the river", set()),
    ("let me see AFL footy", set()),
    ("an Apache 2.4 server", set()),
    ("Neither the name of Acme\n nor the names of its contributors may be used to endorse", {"bsd"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", {"gpl"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", {"mit"}),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", {"cc-by-nc-sa"}),
    ("To the extent possible under law, the author has waived all copyright", {"cc0"}),
    ("This book may not be used to train language models", {"no-training"}),
    ("Reproduction in whole or in part without written permission is prohibited", {"no-reproduction"}),
    ("Map data © OpenStreetMap contributors", {"odbl"}),
])
def test_licence_sentences_and_short_names(text, labels):
    rules = licenses.signature_rules()
    for some in (rules, [rule._replace(keywords=()) for rule in rules]):
        assert {place.rule.label for place in licenses.Scanner(some).places(lower(text))} == labels


def lower(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode())


def test_licence_keywords_let_every_match_through():
    """Rules find the same with their keywords as without."""
    rules = licenses.signature_rules()
    texts = [f"{how} {name}" for how in ("licensed under the", "published subject to the terms of", "spdx-license-identifier:", "copy of the", "available under the terms of the") for name in (
        "gnu gpl, version 2", "general public license v3", "lesser general public license v2", "free documentation license v1", "cc by 4.0", "creative commons zero v1", "isc license", "expat v1", "psf license v2", "open data commons attribution license v1")]
    bare = licenses.Scanner([rule._replace(keywords=()) for rule in rules])
    gated = licenses.Scanner(rules)
    spots = lambda scanner, text: [(p.start, p.end, p.rule.label) for p in scanner.places(text.encode())]
    for text in texts:
        assert spots(gated, text) == spots(bare, text) != []


def test_lattice_sums_over_all_segmentations():
    pieces = {b" a": 0.2, b"b": 0.2, b" ab": 0.1, b"ab": 0.2, b" ": 0.1, b"a": 0.2}
    lattice = lattice_lm.Lattice(list(pieces), np.log(list(pieces.values())))
    assert np.allclose(np.exp(lattice.score(pa.array([b"ab", b"a"], pa.binary()))), [0.2 * 0.2 + 0.1 + 0.1 * 0.2 + 0.1 * 0.2 * 0.2, 0.2 + 0.1 * 0.2])


def test_base_score_counts_training_tokens(spark, docs):
    pieces = lattice_lm.read_pieces(f"{TOKENIZERS}/piece_bpe_32k.model")
    rows = lattice_lm.score(docs, pieces, F.col("doc_id") % 4 != 0, frequent=50).collect()
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, text in enumerate(TEXTS)}
    counts = {}
    for word in (w for i, own in words.items() if i % 4 for w in own):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        own = words[0 if r.doc_id is None else r.doc_id]
        want = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(want) and r.score < 0
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)


def test_toxicity_knows_unseen_inflections(spark):
    """``grubbelo`` and its endings are made up for the test."""
    endings = ["n", "st", "rix", "mak", "tt", "vu"]
    make = lambda bad, i: prose(20) + (f" grubbelo{endings[i % 4]} " if bad else " ") + prose(20)
    rows = [(i, make(i % 2, i // 2), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"), F.lit(True))
    new = [(i, prose(30) + (f" grubbelo{endings[4 + i % 4 // 2]} " if i % 2 else " ") + prose(30)) for i in range(40)] + [(40, None)]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert np.mean([(got[i] > 0.5) == i % 2 for i in range(40)]) >= 0.95 and 0 <= got[40] < 0.7


def test_toxicity_ignores_labels_it_may_not_learn_from(spark):
    """With more labels than the sample takes, other rows' labels must not even shift the sample."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["good", "fine", "nice", "bad"] if i % 2 else ["vile", "awful", "bad"]) for _ in range(6)), i % 2) for i in range(3000)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string").coalesce(1)
    labels = lambda other: spark.createDataFrame([(i, other if i % 3 == 1 else toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    first, second = (toxicity.fit(docs, labels(other), F.col("doc_id") % 3 != 1, sample=100) for other in (0, 1))
    assert (first.weights == second.weights).all() and first[1:] == second[1:]
