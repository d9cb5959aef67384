"""Text operators against brute force on small rows made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardwatch.llm.licence_notices import NOTICES, licence_labels
from wardwatch.llm.minhash_groups import COORDINATES, minhash_groups, rarest_posts
from wardwatch.llm.quality_rules import good_documents, quality_verdicts
from wardwatch.llm.repeated_spans import with_unique_text, without_repeats
from wardwatch.llm.secret_ownership import PLACEHOLDER, secret_spans, without_secrets
from wardwatch.llm.similar_documents import (
    _meetings,
    across_components,
    largest_components,
    long_sketches,
    one_per_group,
    signatures,
    similar_groups,
    without_unlike_long_sets,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_groups(texts, shingle=4, percent=85):
    sets = []
    for text in texts:
        words = words_of((text or "").lower())
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_similar_groups_equal_brute_force(documents, prose):
    # Chains of copies that each drop one more word, so that the ends aren't similar.
    base = [f"c{i}" for i in range(40)]
    texts = prose + [" ".join(base[i:]) for i in range(12)] + prose[:3]
    rows = similar_groups(documents(texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected_groups(texts)


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 100])
def test_similar_sets_share_a_signature(percent):
    random = np.random.default_rng(3)
    for size in [*range(1, 40), 150, 700]:
        for more in range(size * 100 // percent - size + 1):
            # Sets of which one holds the other, and sets with as many exchanged shingles as may be.
            swapped = (100 * size - percent * (size + more)) // (100 + percent)
            for other in {0, swapped}:
                hashes = random.integers(1, 1 << 63, size + more + other, np.uint64)
                a, b = np.sort(hashes[:size]), np.sort(hashes[other:])
                sizes = np.array([len(a), len(b)])
                owner, signature = signatures(sizes, np.concatenate([a, b]), np.zeros(sizes.sum(), np.uint8), percent)
                assert (a.tolist() == b.tolist()) or set(signature[owner == 0]) & set(signature[owner == 1]), (size, more, other)


def test_long_sketches_rule_out_only_unlike_sets(spark):
    random = np.random.default_rng(4)
    sizes = np.array([5000, 5000, 5000, 4300, 3900, 4300, 900, 1100, 0])
    hashes = random.integers(1, 1 << 63, sizes.sum(), np.uint64)
    first = np.cumsum(sizes) - sizes
    # Set 1 shares 4,600 of its shingles with set 0 (85 %), sets 3 and 4 lie in it, set 7 holds set 6.
    for at, of, n in ((1, 0, 4600), (3, 0, 4300), (4, 3, 3900), (7, 6, 900)):
        hashes[first[at] : first[at] + n] = hashes[first[of] : first[of] + n]
    rows = [(i, int(size), sketch) for i, (size, sketch) in enumerate(zip(sizes, long_sketches(sizes, hashes).to_pylist(), strict=True))]
    sets = spark.createDataFrame(rows, "shingles long, size long, long_sketch array<long>")
    pairs = [(0, 1), (0, 2), (0, 3), (3, 4), (2, 5), (4, 5), (6, 7), (6, 8)]
    kept = without_unlike_long_sets(spark.createDataFrame(pairs, "a long, b long"), sets, 85)
    assert sorted(map(tuple, kept.collect())) == [(0, 1), (0, 3), (3, 4), (6, 7), (6, 8)]


def test_small_sets_at_another_limit_equal_brute_force(documents, prose):
    # Texts of which one holds the other with two words more: 8 of 10, 9 of 11 and 10 of 12 shingles.
    texts = prose + [" ".join(f"{size}s{i}" for i in range(n + 4)) for size in (8, 9, 10) for n in (size, size + 2)]
    rows = similar_groups(documents(texts), shingle=5, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected_groups(texts, 5, 80)


def test_sets_that_share_a_signature_are_found_with_one_shuffle(spark):
    rows = [(1, [10, 11]), (2, [11, 12]), (3, [13]), (4, []), (5, None), (6, [14, 14]), (7, [11, None]), (8, [None])]
    met = _meetings(spark.createDataFrame(rows, "shingles long, signatures array<long>"))
    assert sorted(map(tuple, met.collect())) == [(11, 1), (11, 2), (11, 7)]
    assert "ReusedExchange" in met._jdf.queryExecution().executedPlan().toString()


def test_one_document_per_group_stays(documents, prose):
    docs = documents(prose)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    groups = expected_groups(prose)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, (_, g) in groups.items() if i == g)


def without_repeats_by_hand(texts, window):
    counts = Counter()
    for text in texts:
        words = words_of(text)
        counts.update(tuple(words[i : i + window]) for i in range(len(words) - window + 1))
    want = {}
    for doc_id, text in enumerate(texts):
        words = words_of(text)
        gone = set()
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        want[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return want


def test_repeated_windows_equal_brute_force(documents, prose):
    texts = prose + [prose[0]]
    want = without_repeats_by_hand(texts, 35)
    docs = documents(texts)
    rows = without_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == want
    cut = {r["doc_id"]: r["text"] for r in with_unique_text(docs).collect()}
    assert cut[2] == want[2][2] and cut[4] == texts[4] and cut[9] is None


def test_branching_and_looping_passages_equal_brute_force(documents):
    # Made-up texts of few words, which branch everywhere, and pieces of one long text, which rarely do.
    random = np.random.default_rng(3)
    source = [f"w{i}" for i in random.integers(0, 5000, 2000)]
    texts = [" ".join(random.choice(["a", "b", "c"], size)) for size in random.integers(0, 60, 60)]
    texts += [" ".join(source[i : i + size]) for i, size in zip(random.integers(0, 1900, 40), random.integers(5, 400, 40), strict=True)]
    texts += ["a b " * 50, " ".join(source)] + [" ".join([*source[500:700], "x", *source[701:900]])] * 3
    rows = without_repeats(documents(texts), window=9, edge=3).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == without_repeats_by_hand(texts, 9)


def test_quality_metrics_and_hosts(documents, prose):
    repeated = "one two three four five six seven eight " * 5
    docs = documents([*prose, repeated, "a # b\n\na # b\n c"])
    rows = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    assert rows[13]["n_repeat_words"] == 40 and rows[13]["base_failed"] and not rows[13]["kept"]
    assert (rows[14]["n_symbols"], rows[14]["n_dup_lines"], rows[14]["word_chars"]) == (2, 1, 7)
    assert rows[0]["kept"] and rows[9]["base_failed"] and rows[9]["n_words"] == 0
    good = good_documents(docs)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == {i for i, r in rows.items() if r["kept"]}


def test_a_host_that_always_fails_is_rejected(documents):
    good = " ".join(f"word{i}" for i in range(50))
    poor = documents(["too short"] * 400 + [good], "poor").union(documents([good] * 400, "fine"))
    rows = quality_verdicts(poor).where("n_words = 50").groupBy("kept").count().collect()
    assert {r["kept"]: r["count"] for r in rows} == {True: 400, False: 1}


def test_licence_names_and_notices(documents):
    notice = NOTICES["mit"].replace("without restriction", "with no restriction at all")
    texts = ["x GNU general-public LICENSE, cc by! cc by", notice, "general public license", None, "mit", "mit license"]
    rows = {r["doc_id"]: r for r in licence_labels(documents(texts)).collect()}
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["base_labels"]) == (3, 1, 7, "cc-by,gpl")
    assert (rows[1]["n_base"], rows[1]["labels"]) == (0, "mit") and 0.7 <= rows[1]["score"] < 1
    assert [rows[i]["labels"] for i in (2, 3, 4, 5)] == ["", "", "", "mit"]
    assert rows[3]["n_words"] == 0 and rows[3]["first_word"] is None


def test_secrets_are_found_and_masked(documents):
    # Credentials made up for this test.
    live, copied = "Zx81" * 6, "q9W8e7R6" * 3
    texts = [f"é password = '{live}' end", "token: abc secret", "AKIA" + "A1" * 8, "0" * 23 + " " + "a1" * 12, None, ""]
    docs = documents(texts)
    for host in ("a/x", "b/x", "c/x"):
        docs = docs.union(documents([f"api_key={copied}"], host))
    spans = {(r["doc_id"], s["kind"], s["start"], s["end"]) for r in secret_spans(docs).collect() for s in r["spans"]}
    assert {x for x in spans if x[0] in (1, 2, 3)} == {(2, "access", 0, 20), (3, "hex", 24, 48)}
    assert (0, "assign", 2, 2 + len(f"password = '{live}")) in spans
    masked = without_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == 9
    out = masked.where("source = 'host'").select("doc_id", "text").collect()
    out = {r["doc_id"]: r["text"] for r in out}
    assert out[0] == f"é {PLACEHOLDER}' end" and out[1] == texts[1] and out[4] is None
    assert masked.where(F.col("text").contains(copied)).count() == 3


def test_tokens_of_few_owners_are_live_and_of_many_copied(documents):
    # Tokens made up for this test.
    forms = ["ghp_" + "{0}aB3" * 9, "xoxb-" + "{0}12-" * 6, "eyJ{0}bGciOiJIUzI.eyJ{0}dWIiOiI.{0}c2lnbmF0dXJl", "{0}Qz7/" * 10]
    shared, copied = ([form.format(x) for form in forms] for x in "kw")
    docs = documents([f"see {x} here" for x in shared + copied], "a/x")
    docs = docs.union(documents([f"see {x} here" for x in shared + copied], "b/x")).union(documents([f"see {x} here" for x in copied], "c/x"))
    spans = secret_spans(docs).select(F.explode("spans").alias("x")).select("x.*").where("start = 4")
    assert {(r["copied"], r["repositories"]): r["count"] for r in spans.groupBy("copied", "repositories").count().collect()} == {
        (False, 2): 8,
        (True, 3): 12,
    }
    texts = [r["text"] for r in without_secrets(docs).collect()]
    assert texts.count(f"see {PLACEHOLDER} here") == 8 and all(texts.count(f"see {x} here") == 3 for x in copied)


def test_empty_tables_give_no_rows(documents):
    none = documents([])
    for rows in (
        similar_groups(none), one_per_group(none), without_repeats(none), quality_verdicts(none), good_documents(none),
        licence_labels(none), secret_spans(none), without_secrets(none),
    ):
        assert rows.count() == 0


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 60)])
def test_minhash_groups_equal_brute_force(documents, prose, shingle, percent):
    base = [f"c{i}" for i in range(120)]
    # A chain of copies that each drop some more words, and copies with one changed word each.
    texts = prose + [" ".join(base[3 * i :]) for i in range(12)] + prose[:3]
    texts += [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 120, 7)] + [f"two words{i}" for i in range(50)]
    rows = minhash_groups(documents(texts), shingle=shingle, percent=percent).collect()
    want = expected_groups(texts, shingle, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {i: (*x, x[1] == i) for i, x in want.items()}


def test_no_documents_have_no_minhash_groups(documents):
    assert minhash_groups(documents([])).collect() == []
    assert [tuple(r)[1:] for r in minhash_groups(documents([None])).collect()] == [(0, 0, 0, True)]


def test_posts_meet_every_pair_with_enough_matches(spark):
    # Signatures made up for the test: random ones, and some that share a given number of values with another.
    random = np.random.default_rng(5)
    signatures_of = random.integers(0, 1 << 62, (60, COORDINATES))
    for i in range(1, 60):
        shared = random.permutation(COORDINATES)[: random.integers(20, COORDINATES + 1)]
        signatures_of[i, shared] = signatures_of[random.integers(0, i), shared]
    sets = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(signatures_of)], "shingles long, signature array<long>")
    lists = {}
    for row in rarest_posts(sets, 40).collect():
        lists.setdefault(row["post"], set()).add(row["shingles"])
    pairs = {(a, b) for a in range(60) for b in range(a) if (signatures_of[a] == signatures_of[b]).sum() >= 40}
    assert pairs and all(any({a, b} <= inside for inside in lists.values()) for a, b in pairs)


def test_sets_are_only_paired_across_components_and_once(spark):
    # Place 1: a large component and three others; place 2: two of equal size; place 3: one alone.
    rows = [(1, f"s{i}", 7) for i in range(20)] + [(1, "t", 3), (1, "u", 9), (1, "v", 9), (1, "w", 5), (2, "t", 3), (2, "u", 9), (3, "t", 3), (3, "x", 3)]
    placed = spark.createDataFrame(rows, "place int, one string, component long")
    left = placed.join(largest_components(placed, "place"), "place")
    found = [(r["place"], *sorted([r["one"], r["other"]])) for r in across_components(left, "place").collect()]
    expected = {(p, *sorted([a, b])) for p, a, x in rows for q, b, y in rows if p == q and x != y}
    assert len(found) == len(set(found)) and set(found) == expected
