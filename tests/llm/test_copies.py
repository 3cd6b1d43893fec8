"""Near copies, repeated passages and fingerprints against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from sample_texts import ODD_TEXTS, prose, table
from vaultflow.llm import fingerprints, near_duplicates, repeats
from vaultflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from vaultflow.llm.repeats import remove_repeats, repeated_windows


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))) if words else frozenset()


def groups(texts):
    """The smallest doc_id that links reach, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in texts]
    label = {i: i for i, _ in sets if i is not None}
    changed = True
    links = [(i, j) for i, a in sets for j, b in sets if i is not None and j is not None and a and b and 100 * len(a & b) >= 75 * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            if label[i] > label[j]:
                label[i], changed = label[j], True
    return label


def edited(text, share, seed):
    rng = random.Random(seed)
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def near_copies():
    """Chains of copies with a few words changed, near and beyond the similarity that links."""
    texts = []
    for group in range(25):
        text = prose(100 + group, 60 + 20 * group)
        for step in range(12):
            texts.append((1000 * group + step * 7 % 12, text))
            text = edited(text, 0.005 * (1 + step % 6), group * 100 + step)
    return texts


def test_near_duplicate_groups(spark):
    texts = [(i, t) for i, t in ODD_TEXTS if i not in (None, 12)] + [(i + 100, t) for i, t in near_copies()]
    want = groups(texts)
    rows = near_duplicate_groups(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == sorted(
        (i, len(shingles(t)), want[i], want[i] == i) for i, t in texts)


def changed(words, places, name):
    return [f"{name}x{k}" if k in places else w for k, w in enumerate(words)]


def test_copies_that_resemble_only_their_original(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 50)
    words, rng = prose(400, 300).split(), random.Random(5)
    texts = [(0, " ".join(words))] + [(k, " ".join(changed(words, rng.sample(range(300), 6), f"c{k}"))) for k in range(1, 300)]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert found == groups(texts) and list(found.values()).count(0) > 250


def test_link_among_many_texts_that_look_almost_as_alike(spark):
    words, rng = prose(401, 300).split(), random.Random(6)
    texts = []
    for k in range(0, 400, 2):  # two texts with two changes in common are just alike enough
        places = rng.sample(range(2, 298, 5), 10)
        own = changed(words, places[:2], f"t{k}")
        texts += [(k, " ".join(changed(own, places[2:6], f"a{k}"))), (k + 1, " ".join(changed(own, places[6:], f"b{k}")))]
    want = groups(texts)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, texts)).collect()} == want
    assert 100 < len(set(want.values())) < 400


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, ODD_TEXTS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[4] == 1 and not ids[5] and not ids[6] and ids[1] == ids[2] == ids[3] == ids[7] == ids[8] == 1 and ids[None] == 1
    assert near_duplicate_groups(table(spark, [])).count() == 0


def cut(texts, width=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + width] for d in data for k in range(len(d) - width + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - width + 1):
            if seen[d[k:k + width]] > 1:
                gone[k:k + width] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        yield len(d), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), hashlib.sha256(kept).hexdigest()


def test_repeated_passages(spark):
    passage, other = prose(50, 60), prose(51, 45)
    made = [(200 + k, f"{prose(60 + k, 30)} {passage if k % 2 else other}{'!' if k % 3 else ''} {prose(90 + k, 5)}") for k in range(40)]
    made += [(300, "é" * 99 + passage[:200]), (301, "é" * 100 + "x"), (302, "xé" + "é" * 99), (303, passage[:199]), (304, "ab" * 150)]
    texts = [(i, t) for i, t in ODD_TEXTS if i != 7] + made
    want = sorted((str(i), *row) for (i, _), row in zip(texts, cut([t for _, t in texts])))
    found = remove_repeats(table(spark, texts)).drop("kept")
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == want
    assert remove_repeats(table(spark, [])).count() == 0


def test_repeated_passages_around_an_anchor_with_many_segments(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", 1)
    passage = prose(70, 70)
    texts = [(k, f"{prose(200 + k, k % 9)} {passage[k % 40:len(passage) - k % 23]} {prose(300 + k % 5, 9)}") for k in range(60)]
    want = sorted((str(i), *row) for (i, _), row in zip(texts, cut([t for _, t in texts])))
    assert sorted((str(r[0]), *r[1:]) for r in remove_repeats(table(spark, texts)).drop("kept").collect()) == want


def test_windows_of_an_index():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = np.arange(0, 2980, 3)
    counts = Counter(data[s:s + 12].tobytes() for s in starts)
    assert repeated_windows(data, starts, np.ones(len(starts), np.int64), 12).tolist() == [counts[data[s:s + 12].tobytes()] > 1 for s in starts]


def test_fingerprints(spark):
    text = prose(9, 3000, 10**6)
    texts = [*ODD_TEXTS, (50, text), (51, text[:len(text) // 2]), (52, edited(text, 0.03, 1))]
    docs = table(spark, texts).withColumnRenamed("source", "fingerprint")
    found = [r.sketch for r in fingerprints.fingerprint_columns(docs, {"sketch": "text"}, keep=["doc_id", "fingerprint"]).collect()]
    by_set = {}
    for (_, t), sketch in zip(texts, found):
        assert by_set.setdefault(shingles(t), sketch) == sketch
    whole, half, other = map(fingerprints.from_text, found[-3:])
    a, b = shingles(text), shingles(texts[-1][1])
    assert abs(fingerprints.resemblance(whole, other) - len(a & b) / len(a | b)) < 0.15
    assert fingerprints.containment(half, whole) > 0.7 and abs(fingerprints.distinct_shingles(whole) / len(a) - 1) < 0.3
    assert fingerprints.resemblance(whole, whole) == 1 and fingerprints.resemblance(whole, whole[:0]) == 0
    assert (fingerprints.merge(half, whole) == whole).all()
