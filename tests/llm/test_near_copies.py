"""Near copies found by MinHash bands and odd sketches against comparing all pairs, on texts made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from crashlens.llm import odd_sketches
from crashlens.llm.odd_sketches import link_near_copies
from tests.llm.test_texts import TEXTS, WORDS, components, prose


def sets_by_hand(texts: list[str | None], size: int) -> dict[int, set]:
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()
    return sets


def varied_copies(seed: int, copies: int, most_edits: int) -> list[str]:
    """Texts that differ from one of two originals by some words changed, left out or put in; many edits are shared."""
    made = random.Random(seed)
    texts = [prose(30, 150), prose(31, 90), *(prose(1000 + i, 60) for i in range(20))]
    edits = [[(made.randrange(90), made.choice(WORDS)) for _ in range(12)] for _ in range(2)]
    for _ in range(copies):
        kind = made.randrange(2)
        words = texts[kind].split()
        for at, word in made.sample(edits[kind], made.randrange(most_edits)):
            words[at] = word
        if made.random() < 0.3:
            words.insert(made.randrange(len(words)), made.choice(WORDS))
        texts.append(" ".join(words))
    made.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent,most_edits", [(85, 7), (80, 9), (90, 5)])
def test_groups_are_those_of_all_pairs(spark, percent, most_edits):
    texts = varied_copies(percent, 300, most_edits)
    sets = sets_by_hand(texts, 5)
    expected = components(sets, percent)
    assert 25 < len(set(expected.values())) < 250
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = link_near_copies(frame, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}


def test_odd_rows(spark):
    rows = [*((i, t, "x") for i, t in enumerate(TEXTS)), (6, TEXTS[6], "x"), (None, "no id", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)
    sets = sets_by_hand(TEXTS, 5)
    group = components(sets, 85)
    found = link_near_copies(frame).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets} | {None: (1, None)}
    assert link_near_copies(frame.limit(0)).count() == 0


def test_sketches_tell_how_similar_sets_are():
    made = np.random.Generator(np.random.PCG64(4))
    common = made.integers(0, 2**63, 900, dtype=np.uint64)
    for similarity in (0.95, 0.9, 0.8):
        apart = []
        for _ in range(40):
            own = made.integers(0, 2**63, 1000, dtype=np.uint64)
            rest = round(900 * (1 - similarity) / similarity / 2)
            sketches = odd_sketches.odd_sketches(odd_sketches.min_hashes([np.concatenate([common, part]) for part in (own[:rest], own[500 : 500 + rest])]))
            apart.append(int(np.bitwise_count((sketches[0] ^ sketches[1]).view(np.uint64)).sum()))
        bits = odd_sketches.SKETCH_BITS
        flips = -bits / 2 * np.log(1 - 2 * np.mean(apart) / bits)
        assert abs(1 - flips / 2 / odd_sketches.SAMPLES - similarity) < 0.02
        assert max(apart) <= odd_sketches.most_bits_apart(round(100 * similarity))
