"""Text operators against brute-force versions, on small rows with odd ones among them.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from contrail.llm import (
    components, compression_quality, decontaminate, language_model, license_join, near_duplicates, packing,
    repeated_passages, rule_list, shared, token_records, toxicity)
from contrail.llm.run_length_index import RunLengthIndex
from contrail.llm.token_ids import WordEncoder

SCHEMA = "doc_id long, text string, score double, label string"
BLANK_WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def blank_words(text):
    return re.findall(BLANK_WORD, lower(text))


def letter_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(pick.choice(words) for _ in range(n))
    passage = prose(70)
    base = prose(200)
    near = base.split()
    near[50] = "changed"
    texts = [None, "", "   \n\t ", "one", "Two words", base, base, " ".join(near), prose(20000),
             "again and again " * 80, f"{prose(60)} {passage} {prose(40)}", f"{prose(30)} {passage}",
             "a" * 900, f"Released under the MIT License.\n{prose(10)}", "x | y\nx | y\n#\n\n", "﻿É İ K"]
    out = [(i, t, 0.5, "clash") for i, t in enumerate(texts)]
    return [*out, out[5], (None, "no id", None, None), (None, base, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(got, wanted):
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, wanted), key=str)


def test_text_statistics(docs, rows, empty):
    def brute(text):
        words = re.findall(BLANK_WORD, text or "")
        lines = [line for line in (text or "").split("\n") if re.search(BLANK_WORD, line)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    same(rule_list.text_statistics(docs).select(columns).collect(), [(r[0], *brute(r[1])) for r in rows])
    assert rule_list.text_statistics(empty).count() == 0


def test_different_windows_of_a_long_text_are_not_repeats(spark):
    text = "array_join(transform(sequence(1, 4194304), i -> cast(i as string)), ' ')"
    docs = spark.range(1).selectExpr("id doc_id", f"{text} text")
    assert rule_list.text_statistics(docs).first().n_repeat_words == 0


def test_rules_find_a_planted_threshold(spark):
    texts = [(i, ("good plain words here " if i % 3 else "bad# words& here$ now ") + " ".join(
        f"w{i}x{k}" for k in range(60))) for i in range(600)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    statistics = rule_list.text_statistics(frame)
    rules = rule_list.learn_rules(statistics, labels)
    rejected = statistics.where(rule_list.verdict(rules).isNotNull())
    assert {r.doc_id % 3 for r in rejected.collect()} == {0} and rejected.count() == 200
    assert rule_list.learn_rules(statistics, labels.where("quality = 1")) == []


def test_near_duplicates(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        w = blank_words(text)
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = {}
    for g, row in zip(group, rows):
        if row[0] is not None:
            first[g] = min(first.get(g, row[0]), row[0])
    wanted = [(r[0], len(s), first.get(g, r[0])) for r, s, g in zip(rows, sets, group)]
    got = near_duplicates.near_duplicates(docs, percent=85, words=3)
    same(got.drop("kept").collect(), wanted)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_of_each_group_stays_where_ids_are_missing_or_shared(spark):
    words = [f"word{i}" for i in range(300)]
    base, near, other = (" ".join(w) for w in (words, [*words[:-1], "edit"], words[::-1]))
    docs = spark.createDataFrame(
        [(7, base), (None, near), (None, near), (None, other), (None, other + " more"), (8, "alone"),
         (8, near), (9, None), (None, "")], "doc_id long, text string")
    got = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert len(got) == 5 and {tuple(r) for r in got} >= {(7, base), (8, "alone"), (9, None), (None, "")}


def test_a_large_group_of_near_copies_is_one_component(spark):
    base = [f"word{i}" for i in range(300)]
    copies = [(i, " ".join(base[:i] + ["edit"] + base[i + 1:])) for i in range(250)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_components_are_whole_and_their_links_are_read_once(spark, monkeypatch):
    pick = random.Random(8)
    names = pick.sample(range(10_000), 700)
    pairs = list(zip(names[:99], names[1:100]))                              # a long path
    pairs += [(max(names[100:200]), n) for n in names[100:200]]              # a star, its centre linked with itself
    pairs += [tuple(pick.sample(names[200:300], 2)) for _ in range(2000)]    # a dense group
    pairs += [tuple(pick.sample(names[300:], 2)) for _ in range(250)]        # many small ones
    smallest = {n: n for pair in pairs for n in pair}
    for _ in smallest:
        before = dict(smallest)
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            break
    read = []

    def stored(df, path):
        out = shared.stored(df, path)
        read.extend([out.count()] * path.endswith("links"))
        return out
    monkeypatch.setattr(components, "stored", stored)
    found = components.smallest_reachable(spark.createDataFrame(pairs, "a long, b long"))
    assert sorted(tuple(r) for r in found.select("node", "label").collect()) == sorted(smallest.items())
    assert len(read) > 1 and read[-1] == 0 and sum(read[1:]) < read[0] / 2


def test_no_link_is_lost_in_a_group_of_borderline_copies(spark):
    pick, base, copies = random.Random(5), [f"word{i}" for i in range(300)], []
    for i in range(240):
        words = list(copies[pick.randrange(i)] if i % 3 == 2 else base)
        for k in pick.sample(range(300), pick.randint(6, 18)):
            words[k] = f"edit{i}x{k}"
        copies.append(words)
    sets = [{tuple(w[k:k + 3]) for k in range(298)} for w in copies]
    group = list(range(240))
    for a in range(240):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < 220
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(copies)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(frame, percent=80, words=3).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == group


@pytest.mark.parametrize("anchor_blocks", [20_000, 0])
def test_repeated_spans(docs, rows, anchor_blocks):
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    covered = {}
    for d in data:
        covered[d] = {k for i in range(len(d) - 199) if seen[d[i:i + 200]] > 1 for k in range(i, i + 200)}
    spans = repeated_passages.repeated_spans(docs, anchor_blocks=anchor_blocks)
    texts = docs.selectExpr("text", "xxhash64(text) text_key").distinct()
    got = {r.text.encode(): {k for s in r.spans for k in range(s["from"], s["to"])}
           for r in texts.join(spans, "text_key").collect()}
    assert got == {d: c for d, c in covered.items() if c}


def test_only_blocks_that_agree_far_around_their_anchor_are_indexed():
    pick = random.Random(9)

    def noise(n):
        return bytes(pick.choice(b"abcdefghij") for _ in range(n))
    common = {n: noise(n) for n in (60, 120, 170, 200, 201, 230, 400)}
    rows, strings = {}, {}
    for n, passage in common.items():
        for copy in range(3):
            data = noise(300) + passage + noise(300)
            starts, stops, anchors, inner, places = repeated_passages.anchored(data)
            assert not inner.any()
            for a, b, anchor, place in zip(*(x.tolist() for x in (starts, stops, anchors, places))):
                key = (anchor, 1000 * n + 10 * a + copy)
                rows[key] = (place - a, data[a:b + 199])
                strings[key] = {data[i:i + 200] for i in range(a, b)}
    often = Counter(s for some in strings.values() for s in some)
    repeated = {key for key, some in strings.items() if any(often[s] > 1 for s in some)}
    kept = set(repeated_passages._may_share(rows))
    same_anchor = Counter(anchor for anchor, _ in rows)
    assert repeated and repeated <= kept
    assert {key for key in rows if same_anchor[key[0]] > 1 and key[1] // 1000 < 179}.isdisjoint(kept)


def test_repeats_are_cut_out_and_columns_stay(docs, empty):
    got = repeated_passages.without_repeats(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    assert repeated_passages.without_repeats(empty).count() == 0


def test_run_length_index_on_random_blocks():
    pick = random.Random(5)
    source = bytes(pick.choice(b"ab") for _ in range(3000))
    blocks = [source[i:i + pick.randint(20, 400)] for i in (pick.randrange(2900) for _ in range(60))]
    seen = Counter(b[i:i + 40] for b in blocks for i in range(len(b) - 39))
    for block, spans in zip(blocks, RunLengthIndex(blocks).repeats(40)):
        wanted = {k for i in range(len(block) - 39) if seen[block[i:i + 40]] > 1 for k in range(i, i + 40)}
        assert {k for a, b in spans for k in range(a, b)} == wanted


@pytest.fixture(scope="module")
def tokenizer():
    import os
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_words_encode_like_whole_texts(tokenizer, rows):
    pick = random.Random(7)
    parts = ["a", "B", "é", "'s", "'", " ", "\n", "\x1c", "　", "1", ".", "!!", "<|endoftext|>",
             "<|ENDOFTEXT|>", "İ", "Σ", "漢", "\U0001f600", "don't", "|", "\x00", "ß"]
    texts = ["".join(pick.choice(parts) for _ in range(12)) for _ in range(3000)] + [r[1] for r in rows]
    ids, bounds = WordEncoder(tokenizer.to_str()).encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_records_round_trip(docs, rows, tokenizer, tmp_path):
    index = token_records.write_records(docs, f"{tmp_path}/records", end_id=2)
    same([(r.doc_id, tuple(r.ids)) for r in token_records.read_records(index).collect()],
         [(r[0], (*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2)) for r in rows])
    order = [r.doc_id for r in index.orderBy("part", "offset").collect()]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))


def test_damaged_record_is_refused(tmp_path):
    path = tmp_path / "record"
    data = bytearray(token_records.frame(b"some ids"))
    data[10] ^= 1
    path.write_bytes(data)
    with path.open("rb") as file, pytest.raises(ValueError):
        token_records.read_frame(file, 0)


def test_packing_places_every_id_once(docs, rows, tokenizer, empty):
    sequences = {}
    covered = Counter()
    for r in packing.packed(docs).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        covered[r.doc_id] += r.length
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY
    wanted = Counter()
    for r in rows:
        wanted[r[0]] += 1 + len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)
    assert covered == wanted and packing.packed(empty).count() == 0


def test_fill_is_optimal():
    pick = random.Random(11)
    for _ in range(200):
        pool = [pick.randint(1, 30) for _ in range(8)]
        room = pick.randint(1, 60)
        best = max(s for s in (sum(p for k, p in enumerate(pool) if m >> k & 1) for m in range(256)) if s <= room)
        chosen = packing.fill(sorted(set(pool), reverse=True), Counter(pool), room)
        assert sum(n * c for n, c in chosen.items()) == best
        assert all(c <= Counter(pool)[n] for n, c in chosen.items())


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model(spark, docs, rows, empty, order):
    frame = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 2 = 0, true) trained")
    texts = [(r[0], r[0] is None or r[0] % 2 == 0, [*blank_words(r[1]), "\n"]) for r in rows]
    seen, types = Counter(), set()

    def histories(words):      # one end precedes a text
        for i, w in enumerate(words):
            yield ("\n", *words[:i])[max(0, i + 2 - order):], w
    for _, trained, words in texts:
        if trained:
            types.update(words)
            for history, w in histories(words):
                seen.update((*history[k:], w) for k in range(len(history) + 1))
    total = sum(seen[w,] for w in types)

    def chance(history, w):
        if not history:
            return (seen[w,] + 0.5) / (total + 0.5 * (len(types) + 1))
        shorter = language_model.PRIOR * chance(history[1:], w)
        return (seen[*history, w] + shorter) / (seen[history] + language_model.PRIOR)
    wanted = sorted((str(i), len(ws), sum(seen[w,] > 0 for w in ws), total, sum(math.log10(chance((), w)) for w in ws),
                     sum(math.log10(chance(h, w)) for h, w in histories(ws))) for i, _, ws in texts)
    got = sorted((str(r[0]), *r[1:]) for r in language_model.scored(frame, order, 3_000).collect())
    assert [g[:4] for g in got] == [w[:4] for w in wanted]
    assert np.allclose([g[4:] for g in got], [w[4:] for w in wanted])
    assert language_model.scored(empty.selectExpr("doc_id", "text", "true trained"), order).count() == 0


def test_automaton_carries_its_state_across_blocks(monkeypatch):
    pick = np.random.default_rng(5)
    counts = [pick.integers(1, 9, 50), pick.integers(0, 2, 50)]
    model = language_model.BackoffAutomaton(counts, np.arange(50), 100, 10)
    whole = model.traverse()
    monkeypatch.setattr(language_model, "BLOCK", 7)
    assert np.array_equal(whole, model.traverse())


def test_benchmark_matches(spark, docs, rows):
    long = rows[8][1].split()
    items = [(1, " ".join(long[100:115])), (2, "two WORDS"), (3, None), (4, "!!"), (4, "one"),
             (None, " ".join(long[300:312])), (5, " ".join(long[105:120]))]
    frame = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = letter_words(text)
        for i in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    wanted = []
    for row in rows:
        w, hit, found = letter_words(row[1]), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        wanted.append((row[0], len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    got = decontaminate.benchmark_matches(docs, decontaminate.automata(frame)).collect()
    same([(r.doc_id, r.n_words, sum(s.stop - s.start for s in r.spans), r["items"]) for r in got], wanted)
    cleaned = decontaminate.decontaminated(docs, decontaminate.automata(frame))
    assert cleaned.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in cleaned.collect()} == {3, 4}


def test_benchmark_text_is_cut_alike_by_one_automaton_or_several(spark):
    w = [f"w{i}" for i in range(60)]
    items = spark.createDataFrame([(1, " ".join(w[:10])), (2, " ".join(w[5:15])), (3, " ".join(w[40:52]))],
                                  "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, " ".join(["before", *w[:15], *["after"] * 20])),
         (2, " ".join([*w[:10], *["between"] * 12, *w[40:52]])), (3, "clean"), (4, None)],
        "doc_id long, text string")
    several = [a for n in (1, 2, 3) for a in decontaminate.automata(items.where(f"item_id = {n}"))]
    for indexes in (decontaminate.automata(items), several):
        got = {r.doc_id: r.text for r in decontaminate.decontaminated(docs, indexes).collect()}
        assert {i: (t or "").split() for i, t in got.items()} == {
            1: ["before", *["after"] * 20], 3: ["clean"], 4: []}


def test_license_notices_do_not_depend_on_line_breaks(spark):
    # Customary notices in made-up texts.
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that")
    gpl = ("This program is free software: you can redistribute it and/or modify\n"
           "it under the terms of the GNU General Public License as published by")
    apart = " ".join(["all", *["x"] * 9, "rights", *["y"] * 9, "reserved"])
    texts = [mit, bsd, gpl, apart, apart.replace(" ", "\n"), "All\nrights\nreserved."]
    texts += ["word " * n + mit + " word" * 70 for n in range(0, 180, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.label) for r in license_join.matching_blocks(docs).collect()}
    assert got == {(0, "mit"), (1, "bsd"), (2, "gpl"), (5, "proprietary"),
                   *((i, "mit") for i in range(6, len(texts)))}


def test_license_places_and_notices(docs, rows):
    wanted = []
    for row in rows:
        w = letter_words(row[1])
        places = sorted((i, label) for phrase, label in license_join.PHRASES.items()
                        for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split())
        wanted.append((row[0], len(w), places))
    got = license_join.phrase_places(docs).collect()
    same([(r.doc_id, r.n_words, sorted((f.place, f.label) for f in r.found)) for r in got], wanted)
    assert {(r.doc_id, r.label) for r in license_join.matching_blocks(docs).collect()} == {(13, "mit")}


def test_toxicity_ignores_which_group_is_named():
    pick = random.Random(2)
    filler = [f"w{i}" for i in range(200)]
    texts, marks = [], []
    for i in range(400):
        words = [pick.choice(filler) for _ in range(15)]
        toxic = i % 2
        # Made-up bias: one group is named in most insulting texts.
        words += ["horrid"] * toxic + (["muslims"] if toxic and i % 10 else ["women"])
        texts.append(" ".join(words))
        marks.append(toxic)
    model = toxicity.fit(texts, marks)
    assert model.score("muslims live here") < 0.5 < model.score("you are horrid")
    assert abs(model.score("muslims live here") - model.score("women live here")) < 0.1
    assert toxicity.fit(["a"], [1]).score(None) == 0.5


def test_compression_quality_on_held_out_texts(spark, empty):
    pick = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        words = [pick.choice(["river", "house", "walks", "along", "green", "often"]) for _ in range(80)]
        rows.append((i, " ".join(words) if good else "!! ".join(w.upper() for w in words)))
        labels.append((i, good))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = compression_quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    held = [r for r in compression_quality.quality_scores(docs, model).collect()
            if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held)
    assert compression_quality.accepted(empty, model).count() == 0


def test_kept_bytes_counts_runs():
    spans = [{"from": 2, "to": 4}, {"from": 4, "to": 6}, {"from": 8, "to": 9}]
    assert repeated_passages.kept_bytes(b"0123456789", spans) == (b"01679", 2)
    assert hashlib.sha256(repeated_passages.kept_bytes(b"", None)[0]).hexdigest().startswith("e3b0")


def test_clashing_columns_stay(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{passage} end {i}", 1, "x") for i in range(2)],
                                 "doc_id long, text string, spans int, benchmark_spans string")
    items = spark.createDataFrame([("a", " ".join(f"word{i}" for i in range(12)))], "item_id string, text string")
    for left in (repeated_passages.without_repeats(docs), decontaminate.decontaminated(docs, decontaminate.automata(items))):
        assert left.columns == docs.columns
        assert [(r.spans, r.benchmark_spans, r.text.startswith("word0")) for r in left.collect()] == [(1, "x", False)] * 2
