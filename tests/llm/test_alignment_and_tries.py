"""Perfect hashing, tokenizer alignment and conversation tries against brute force, on rows made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardwatch.llm.byte_pairs import vocabulary, vocabulary_path
from wardwatch.llm.conversation_trie import conversation_trie, id_list_digests
from wardwatch.llm.perfect_hash import PerfectHash
from wardwatch.llm.tokenizer_alignment import aligned, pieces_path


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 300_000])
def test_every_key_has_its_own_slot(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 1 << 63, 2 * size, np.uint64))
    inside, outside = keys[::2], keys[1::2]
    table = PerfectHash(inside)
    assert np.array_equal(np.sort(table.slots(inside)), np.arange(len(inside)))
    assert (table.slots(outside) == -1).all()


def expected_alignments(texts):
    """Figures of each text, from the byte range of every token."""
    byte_level = Tokenizer.from_file(vocabulary_path())
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=pieces_path())
    bytes_of = vocabulary(vocabulary_path()).bytes_of

    def ranges(ids, tokens):
        at, out = 0, []
        for number, token in zip(ids, tokens, strict=True):
            out.append((number, at, at + len(token)))
            at += len(token)
        return out

    every, corpus = [], Counter()
    for text in texts:
        a, b = [], []
        if text:
            ids = byte_level.encode(" " + text, add_special_tokens=False).ids
            a = ranges(ids, [bytes_of[i] for i in ids])
            ids = pieces.encode(text)
            tokens = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids]
            b = ranges(ids, tokens)
            if b"".join(tokens) != f" {text}".encode():
                a, b = [], []
        links = [(i, j) for i, a0, a1 in a for j, b0, b1 in b if a0 < b1 and b0 < a1]
        corpus.update(links)
        every.append((a, b, links))
    most = defaultdict(int)
    for (_, j), n in corpus.items():
        most[j] = max(most[j], n)
    out = {}
    for number, (a, b, links) in enumerate(every):
        ends, low, groups = sorted({x[2] for x in a} & {x[2] for x in b}), 0, []
        for high in ends:
            groups.append("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b)))
            low = high
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        out[number] = (len(a), len(b), len(ends), len(links), sum(corpus[x] == most[x[1]] for x in links), sum(corpus[x] for x in links), digest)
    return out


@pytest.mark.parametrize("table_pairs", [0, 40, 1 << 20])
def test_alignments_equal_brute_force(documents, prose, table_pairs):
    texts = [*(x if x is None else x[:3000] for x in prose), "A <s> in <|endoftext|> text", " two  spaces ", "\x00\tn\n", "ﬁ́é", "…" * 40, "x" * 500]
    texts = [*texts, *texts[:3]]
    rows = aligned(documents(texts), table_pairs=table_pairs).collect()
    assert {r["row"]["doc_id"]: tuple(r)[1:] for r in rows} == expected_alignments(texts)


def test_texts_are_read_and_encoded_once(spark, documents, prose):
    seen = spark.sparkContext.accumulator(0)

    def read(text):
        seen.add(1)
        return text

    texts = [x for x in prose if x][:20]
    docs = documents(texts).withColumn("text", F.udf(read, "string")("text"))
    rows = aligned(docs, keep=["doc_id"]).collect()
    assert sorted(tuple(r["row"]) for r in rows) == [(number,) for number in range(len(texts))]
    assert seen.value == len(texts)


def test_no_documents_have_no_alignments(documents):
    assert aligned(documents([])).collect() == []
    assert [tuple(r)[1:] for r in aligned(documents([None])).collect()] == [(0, 0, 0, 0, 0, 0, "")]


def expected_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(inside) - 1) * (len(node[-1][1]) if node else 0)
    return {
        (len(node), min(inside)): (
            min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node], saved[node],
            ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node)),
        )
        for node, inside in members.items()
    }


@pytest.mark.parametrize("top_conversations", [1, 3, 1000])
def test_tries_equal_brute_force(spark, top_conversations):
    # Chat turns made up for the test: chains, branches, copies, conversations that others continue, one very long one.
    opening = [("user", "hello"), ("assistant", "hi")]
    conversations = {
        1: opening, 2: opening, 3: [*opening, ("user", "more")], 4: [*opening, ("user", "more"), ("assistant", "")],
        5: [("user", "hello"), ("user", "hi")], 6: [("userhello", "")], 7: [("", "userhello")], 8: [],
        9: [("user", "long")] * 70, 10: [("user", "long")] * 69, 70000: opening, 200000: opening, -5: [*opening, ("user", "é文")],
    }
    conversations = {c: tuple(turns) for c, turns in conversations.items()}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in (*conversations, None, 1)], "conv_id long")
    nodes, ends = conversation_trie(turns, ids, top_conversations=top_conversations)
    digests = {(r["x"], r["y"]): r["ids_sha256"] for r in id_list_digests(ends).collect()}
    got = {
        (r["depth"], r["conv_id"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"], digests.get((r["x"], r["y"])))
        for r in nodes.collect()
    }
    want = {k: (*v[:-1], hashlib.sha256(v[-1].encode()).hexdigest() if v[-1] else None) for k, v in expected_trie(conversations).items()}
    assert got == want


def test_no_turns_have_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    nodes, ends = conversation_trie(turns)
    assert nodes.collect() == [] and id_list_digests(ends).collect() == []
