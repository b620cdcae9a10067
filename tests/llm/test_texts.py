"""The text operators against plain Python on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from crashlens.llm import (
    decontamination,
    host_reputation,
    importance_sampling,
    jaccard_join,
    language_id,
    license_scan,
    line_dedup,
    quality_rules,
    sentencepiece_codec,
    token_counts,
)

SCHEMA = "doc_id long, text string, key string, removed int"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri", "so", "tu") for b in ("ban", "der", "fol", "gim", "hus", "jat", "kel", "vor")]


def prose(seed: int, n: int) -> str:
    made = random.Random(seed)
    return " ".join(made.choice(WORDS) for _ in range(n))


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at] = "edited"
    return " ".join(words)


LONG = prose(1, 6000)
TEXTS = [
    None, "", "  \n ", "one", "One", "two words", prose(2, 120), prose(2, 120).upper(), edited(prose(2, 120), 60),
    edited(edited(prose(2, 120), 10), 90), LONG, LONG + " end", prose(3, 60), prose(3, 60), "é ü 漢字 😀 <|endoftext|> x\u0085y",
    "a a a a a a a a a a a a", "Released under the MIT License.\n" + prose(4, 30),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with a repeated row and columns whose names the operators use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", "x", 0)], SCHEMA).repartition(3)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_texts_are_linked(docs, size, percent):
    found = by_id(jaccard_join.link_similar(docs, size, percent))
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()
    group = components(sets, percent)
    assert {i: (len(sets[i]), group[i]) for i in sets} == {i: (found[i].n_shingles, found[i].component_id) for i in sets}


def components(sets: dict, percent: int) -> dict:
    """The smallest key that each set is linked with, by comparing all pairs."""
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_copies_too_far_from_their_original_link_with_each_other(spark, size, percent):
    made, texts = random.Random(5), [prose(30, 150), prose(31, 90)]
    for _ in range(240):
        words = made.choice(texts).split()
        for _ in range(made.choice((0, 1, 1, 2, 5, 6))):
            at = made.randrange(len(words))
            words[at : at + made.choice((0, 1, 1))] = made.choice(([], [made.choice(WORDS)]))
        texts.append(" ".join(words))
    made.shuffle(texts)
    sets = {i: {tuple(t.split()[k : k + size]) for k in range(len(t.split()) - size + 1)} for i, t in enumerate(texts)}
    expected = components(sets, percent)
    assert 20 < len(set(expected.values())) < 200
    copies = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in jaccard_join.link_similar(copies, size, percent).collect()} == expected


def test_unlike_members_of_a_group_are_reached_through_others(spark):
    texts = [prose(9, 200)]
    for step in range(12):
        texts.append(edited(texts[-1], 15 * step + 5))
    chain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.link_similar(chain, 3, 90).collect()} == {0}


def test_no_texts_make_no_groups(docs):
    assert jaccard_join.link_similar(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_in_long_documents(spark, docs):
    item = prose(20, 40)
    planted = spark.createDataFrame(
        [(100, f"{LONG} {item.upper()} {LONG}", "x", 0), (101, edited(item, 3), "x", 0), (102, edited(edited(item, 10), 25), "x", 0), (103, " ".join(item.split()[:20]), "x", 0)], SCHEMA
    )
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontamination.find_contained_items(docs.union(planted), items).collect()
    # Of 36 shingles the edit at word 3 breaks four; the edits at 10 and 25 break ten.
    assert {(r.doc_id, r.item_id): round(r.contained, 3) for r in found} == {(100, 1): 1.0, (101, 1): round(32 / 36, 3)}
    assert decontamination.find_contained_items(docs, items.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark, monkeypatch):
    chinese, thai = "今天天气很好我们去公园散步吧", "วันนี้อากาศดีมาก"
    texts = ["A quick, brown fox jumps over", "quick brown fox jumps", f"x {chinese} y", f"x {chinese[:9]} {chinese[10:]}", f"({thai})", LONG]
    items = ["quick brown fox jumps over", "brown fox jumps", chinese, thai, " ".join(LONG.split()[500:506]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {r.item_id for r in decontamination.too_short(items).collect()} == {1, 5}
    for size in (decontamination.PASS_BYTES, 40):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        found = decontamination.find_contained_items(docs, items).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 2), (4, 3), (5, 4)}


def test_licences(docs):
    found = by_id(license_scan.scan_licenses(docs))
    assert (found[16].base_labels, found[16].labels, found[16].n_base, found[16].first_word, found[16].score) == ("mit", "mit", 1, 1, 1.0)
    assert (found[0].n_words, found[0].labels, found[0].first_word, found[0].score) == (0, "", None, 0.0)
    matcher = license_scan.LicenseMatcher({"a b a": "x", "b a b": "y"}, [("z", "c a b a b d")])
    names = {h: w for w in "abcd" for h in license_scan.word_hashes(w)}
    for seed in range(50):
        text = " ".join(random.Random(seed).choices("abcd", k=30))
        words = license_scan.split_words(license_scan.pa.array([text]), license_scan.ALPHANUMERIC)
        places, _ = matcher.scan(words.hashes, license_scan.shingles(words, 3)[0])
        spelt = "".join(names[int(h)] for h in words.hashes)
        assert places == sorted((i, p) for p, phrase in enumerate(("aba", "bab")) for i in range(28) if spelt[i : i + 3] == phrase)


def test_token_counts_are_the_library_s_and_are_cached(docs, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    appended = []
    for _ in range(2):
        found = by_id(token_counts.count_tokens(docs, path, f"{scratch}/counts"))
        assert expected == {i: found[i].n_tokens for i in expected}
        cache = docs.sparkSession.read.parquet(f"{scratch}/counts")
        assert cache.distinct().count() == len({t or "" for t in [*TEXTS, "no id"]})
        appended.append(cache.count())
    assert appended[0] == appended[1]


def test_sentencepiece_round_trip_and_parity(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(sentencepiece_codec.encode_texts(docs, path))
    for i, text in enumerate(TEXTS):
        assert found[i].piece_ids == library.encode(text or "")
        assert found[i].lossless


def test_sentencepiece_keeps_words_in_use_when_its_memory_is_full(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = sentencepiece_codec.Codec(file.read())
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED", 3)
    codec.encode(["roads and rivers"])
    kept = codec.known["▁roads"]
    ids = codec.encode(["roads without bridges"])
    assert codec.known["▁roads"] is kept and "▁rivers" not in codec.known
    assert ids == [codec.tokenizer.encode("roads without bridges", add_special_tokens=False).ids]


def test_sentencepiece_agrees_on_whole_documents(spark, sf0001):
    """Every document of the smallest table, piece by piece."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        texts = [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
        sentencepiece_codec.check_parity(file.read(), texts)


def test_unigram_models(spark, scratch):
    """A small model written out for this test: bytes, letters and a few words with scores."""
    model = sentencepiece_codec.sentencepiece_model_pb2.ModelProto()
    scored = {"▁the": -2.0, "▁cat": -3.5, "▁c": -4.0, "at": -3.0, "th": -3.2, "e": -4.5, "s": -4.6, "▁": -3.9, "er": -4.1}
    scored |= {letter: -6.0 - i / 10 for i, letter in enumerate("abcdfghiklmnoprtuvwy")}
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)), *((p, s, 1) for p, s in scored.items())]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = sentencepiece_codec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    with open(f"{scratch}/unigram.model", "wb") as file:
        file.write(model.SerializeToString())
    texts = ["the cats chatter", "other weather", "über the 猫", "", " the  cat "]
    library = sentencepiece.SentencePieceProcessor(model_file=f"{scratch}/unigram.model")
    found = by_id(sentencepiece_codec.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{scratch}/unigram.model"))
    assert [found[i].piece_ids for i in range(len(texts))] == library.encode(texts)
    assert all(r.lossless for r in found.values())


def test_languages_of_unseen_texts(spark, docs):
    made = {"xx": "aeiou", "yy": "bcdfg"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(letters, k=4)) for k in range(40)), lang) for lang, letters in made.items() for i in range(40)]
    labelled = spark.createDataFrame([*rows, (1, None, "xx"), (2, "aeiou", None)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(labelled)
    unseen = spark.createDataFrame([(1, "uoiea uoieaa"), (2, "GFDCB gggfff"), (3, "12 — 3"), (4, None)], "doc_id long, text string")
    found = by_id(language_id.identify_languages(unseen, model))
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["xx", "yy", "und", "und"]
    assert language_id.fit_language_model(labelled.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_junk_is_sampled_out(spark, docs):
    rows = [(i, prose(i, 80) if i % 4 else " ".join(f"{w}$$$ !!" for w in prose(i, 40).split())) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = importance_sampling.choose_good_documents(frame, labels)
    assert {r.doc_id for r in drawn.verdicts().where("kept").collect()} == {i for i in range(200) if i % 4}
    assert {tuple(r) for r in drawn.kept().collect()} == {r for r in rows if r[0] % 4}
    unlabelled = importance_sampling.choose_good_documents(docs, labels.limit(0))
    assert unlabelled.verdicts().where("kept").count() == unlabelled.kept().count() == docs.count()
    assert importance_sampling.choose_good_documents(docs.limit(0), labels).kept().count() == 0


def test_later_passages_are_cut(spark, docs):
    passage, short = prose(30, 60), prose(31, 9)
    texts = [f"{short}\n{passage}\nfirst", f"{short}\nsecond\n{passage.upper()} ", f"third\n{short}\n{passage}\n\nend {short}"]
    frame = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SCHEMA)
    found = by_id(line_dedup.drop_repeated_passages(frame))
    assert [found[i].text for i in range(3)] == [texts[0], f"{short}\nsecond\n", "third\n\nend " + short]
    for i, text in enumerate(texts):
        kept, last = "", 0
        for begin, end in found[i].removed:
            kept, last = kept + text[last:begin], end
        assert kept + text[last:] == found[i].text
    odd = line_dedup.drop_repeated_passages(docs)
    assert odd.count() == docs.count()
    assert by_id(odd)[0].text is None


def test_passages_inside_lines_are_cut(spark):
    passage, other = prose(40, 130), prose(41, 70)
    texts = [f"{prose(42, 20)} {passage} {prose(43, 20)}", other, f"begins {edited(passage, 60)} ends\nnext {other} line"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(line_dedup.drop_repeated_passages(frame))
    assert [found[i].text for i in range(3)] == [*texts[:2], "begins edited ends\nnext line"]


@pytest.mark.parametrize("min_words", [1, 4, 7])
def test_every_repeated_run_is_cut(spark, min_words):
    made = random.Random(min_words)
    texts = ["".join(made.choice("abÉé") + made.choice("   \n") for _ in range(made.randrange(40))) for _ in range(60)]
    texts += ["a " * 30, "x y z " * 9, "\n".join(texts[5:9])]
    firsts, expected = {}, []
    for i, text in enumerate(texts):
        words, lines, at = text.lower().split(), [], 0
        for line in text.split("\n"):
            lines.append((at, at + len(line.split()), "line"))
            at = lines[-1][1]
        gone = set()
        for begin, end, kind in [*lines, *((k, k + min_words, "run") for k in range(len(words) - min_words + 1))]:
            first = firsts.setdefault((kind, *words[begin:end]), (i, begin))
            gone |= set(range(max(begin, first[1] + end - begin) if first[0] == i else begin, end))
        passages = "".join("x" if k in gone else " " for k in range(len(words)))
        long = {k for p in re.finditer("x+", passages) if len(p[0]) >= min_words for k in range(*p.span())}
        expected.append([w for k, w in enumerate(words) if k not in long])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = by_id(line_dedup.drop_repeated_passages(frame, min_words=min_words))
    assert [found[i].text.lower().split() for i in range(len(texts))] == expected


def test_rules_and_reputation(spark):
    urls = ["http://a.Example.com/en/1?x", "https://www.example.com/en/2", "http://b.net/es/", "http://b.net", None, "nothing", "ftp://bad.org/x#y"]
    good = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, good int")
    seen = spark.createDataFrame([(100 + i, f"http://{h}.org/{i}", int(h == "fine")) for i in range(60) for h in ("bad", "fine")], good.schema)
    found = {r.page_id: r for r in host_reputation.filter_urls(good.union(seen)).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(7)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("b.net", "/es/", "net/es/", "block"), ("b.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("bad.org", "/x", None, "block"),
    ]
    assert host_reputation.filter_urls(good.limit(0)).count() == 0


def test_quality_measures_and_lines(spark, docs):
    # Menu lines made up as boilerplate.
    rows = [(i, "\n".join(prose(i * 50 + k, 12) if i % 2 else " | ".join(prose(i * 50 + k, 12).split()) for k in range(6))) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    model = quality_rules.fit_line_model(frame, labels)
    assert {r.doc_id for r in quality_rules.apply_quality_rules(frame, model).where("kept").collect()} == {i for i in range(60) if i % 2}
    found = by_id(quality_rules.apply_quality_rules(docs, model))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
