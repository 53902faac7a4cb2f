"""The conversation trie, the permutation index and token alignment against brute force.

All conversations, vectors and texts are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import permutation_index, token_alignment
from contrail.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, place string"


def trie_by_hand(rows, more=()):
    conversations = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {n: ",".join(str(c) for c in sorted(m) if paths[c] == n) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def test_conversation_trie(spark):
    pick = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(pick.randint(1, 9)):
            rows.append((conv * 70_000, turn, pick.choice(["user", None]), pick.choice(["é", "hello", "", None]), "x", "y"))
    rows += [(7, turn, "user", "long", None, None) for turn in range(70)]
    rows += [(8, 1, "b", "tie", None, None), (8, 1, "a", "tie", None, None), (8, None, "z", "first", None, None),
             (None, 0, "user", "no conversation", None, None), rows[0]]
    turns = spark.createDataFrame(rows, TURNS)
    assert sorted(map(tuple, conversation_trie(turns).collect())) == trie_by_hand(rows)
    more = spark.createDataFrame([(9,), (8,), (None,), (9,)], "conv_id long")
    assert sorted(map(tuple, conversation_trie(turns, more).collect())) == trie_by_hand(rows, [9])
    assert conversation_trie(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    matrix = random.normal(size=(3000, 16))
    matrix[1000:2000] = matrix[7]                      # a third of the rows are equal
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(matrix)]
    odd = [(5000, None, ""), (5001, [0.0] * 16, ""), (5002, [math.nan] * 16, ""), (5003, [None] + [1.0] * 15, ""),
           (5004, [1.0, 2.0], ""), (5005, [], ""), (None, [1.0] * 16, ""), (5006, [math.inf] * 16, "")]
    return spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, rank string"), matrix


def test_nearest_neighbours(vectors):
    table, matrix = vectors
    found = defaultdict(list)
    for row in permutation_index.nearest(table, F.col("vec_id") % 100 == 0).collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        apart = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        apart[query] = np.inf
        wanted = np.lexsort((np.arange(3000), apart))[:10].tolist()
        near.sort()
        assert [n[0] for n in near] == list(range(1, 11))
        assert [n[2] for n in near] == pytest.approx(apart[[n[1] for n in near]].tolist(), abs=1e-12)
        assert near == sorted(near, key=lambda n: (n[2], n[1]))
        if 1000 <= query < 2000:
            assert [n[1] for n in near] == wanted      # ties go to the smaller ids
        hits += len({n[1] for n in near} & set(wanted))
    assert hits >= 0.9 * 10 * len(found)


def test_few_and_no_vectors(spark, vectors):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in permutation_index.nearest(few, F.col("vec_id") == 0).collect()]
    assert sorted(got) == [(0, 1, 1, math.sqrt(2)), (0, 2, 2, math.sqrt(2))]
    assert permutation_index.nearest(vectors[0].limit(0), F.col("vec_id") == 0).count() == 0


def test_token_alignment(spark):
    texts = [None, "", " ", "Plain words, twice: plain words.", "é ß ﬁ 日本語  two  blanks", "<|endoftext|></s> 👩‍👩‍👧",
             "plain words", "plain words", "a\tb\r\n\nc " * 300, "x" * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "plain words", 1)],
                                 "doc_id long, text string, row int").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    byte_side = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    byte_side.encode_special_tokens = True
    aligner = token_alignment.Aligner(*token_alignment.vocabularies(folder))

    def spans(ids, spelt):
        ends = np.cumsum([len(spelt[i]) for i in ids]).tolist()
        return list(zip([0, *ends], ends))
    wanted, links, holders = [], [], Counter()
    for doc, text in [*enumerate(texts), (None, "plain words")]:
        a = byte_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = aligner.sides[1].encode([text or ""])[0]
        spelt = [b"".join(side.spelt[i] for i in ids) for side, ids in zip(aligner.sides, (a, b))]
        if not text or spelt != [(" " + text).encode()] * 2:
            wanted.append((doc, 0, 0, 0, ""))
            links.append([])
            continue
        of_a, of_b = spans(a, aligner.sides[0].spelt), spans(b, aligner.sides[1].spelt)
        groups, start = [], 0
        for end in sorted({e for _, e in of_a} & {e for _, e in of_b}):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, s) if start < e <= end)
                                   for ids, s in ((a, of_a), (b, of_b))))
            start = end
        links.append([(i, j) for i, (s, e) in zip(a, of_a) for j, (t, f) in zip(b, of_b) if s < f and t < e])
        holders.update(set(links[-1]))
        wanted.append((doc, len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    top = defaultdict(int)
    for (i, _), n in holders.items():
        top[i] = max(top[i], n)
    wanted = [(*w[:4], len(own), sum(holders[p] == top[p[0]] for p in own), sum(holders[p] for p in own), w[4])
              for w, own in zip(wanted, links)]
    got = token_alignment.alignment(docs, *token_alignment.vocabularies(folder))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)
    assert sum(w[1] > 0 for w in wanted) >= 6
    assert token_alignment.alignment(docs.limit(0), *token_alignment.vocabularies(folder)).count() == 0
