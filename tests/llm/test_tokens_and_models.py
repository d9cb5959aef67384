"""Token coding, packing, search, language and page text on small rows made up for the tests."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardwatch.llm import exact_neighbours, packing, page_text
from wardwatch.llm.byte_pairs import vocabulary_path
from wardwatch.llm.exact_neighbours import best_matches
from wardwatch.llm.language_kernel import languages
from wardwatch.llm.packing import pack, packed_sequences
from wardwatch.llm.page_text import article_labels, main_text, marks_article, node_features, page_nodes, trained
from wardwatch.llm.word_transducer import decoded, encoded


def test_ids_equal_the_library_and_decode_to_the_text(documents, prose):
    texts = [*prose, "It's <|endoftext|> we'll see  ", "a\x85b\x1cc  \n d"]
    library = Tokenizer.from_file(vocabulary_path())
    for row in decoded(encoded(documents(texts))).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_packing_is_gapless_and_complete(documents, prose):
    docs = documents(prose)
    rows = packed_sequences(docs, size=256).collect()
    tokens = {r["doc_id"]: len(r["ids"]) // 4 + 1 for r in encoded(docs).collect()}
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, pieces in by_document.items():
        pieces.sort()
        assert sum(n for _, _, n in pieces) == tokens[doc_id]
        assert all(n == 256 for _, _, n in pieces[1:]) and len(pieces) == -(-tokens[doc_id] // 256)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert by_document.keys() == tokens.keys()


def test_local_search_empties_a_sequence():
    # Best fit needs four sequences here; the pieces fit into three.
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    number, _ = pack(lengths, 10)
    assert len(set(number.tolist())) == 3
    assert max(np.bincount(number, weights=lengths)) <= 10


def test_groups_share_their_last_sequences(documents, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 12)
    # Six tokens each with the end of the document: 72 a group, and 720 in all.
    docs = documents(["one two three four five"] * 120).coalesce(1)
    rows = packed_sequences(docs, size=64).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(120)) and {r["length"] for r in rows} == {6}
    places = {(r["sequence_id"], r["offset"]) for r in rows}
    assert len(places) == 120 and max(offset for _, offset in places) <= 58
    assert len({sequence for sequence, _ in places}) == 12


@pytest.mark.parametrize("blocks", [(1024, 4096), (2, 9)])
def test_search_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(exact_neighbours, "BLOCK_QUERIES", blocks[0])
    monkeypatch.setattr(exact_neighbours, "BLOCK_VECTORS", blocks[1])
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 17))
    vectors[40:60] = vectors[3]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(500, None, "x"), (501, [1.0, None] * 8, "x"), (502, [float("nan")] * 17, "x"), (None, [1.0] * 17, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for query in range(0, 300, 50):
        score = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != query][:5]
        want += [(query, rank + 1, int(i), int(score[i])) for rank, i in enumerate(order)]
    got = best_matches(table.where(F.col("vec_id") % 50 == 0), table)
    assert sorted(map(tuple, got.collect())) == want
    few = table.where("vec_id < 3")
    assert best_matches(few, few).count() == 6
    assert best_matches(few.limit(0), few).count() == 0 and best_matches(few, few.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    held = F.col("doc_id") % 4 == 2
    rows = languages(docs.where(held), docs.where(~held)).select("lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_or_labels_have_no_language(spark, documents):
    docs = documents([None, "", "12 !?", "abc"])
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in languages(docs, unlabelled).collect()} == {"und"}
    one = docs.withColumn("lang", F.lit("en"))
    assert [r["lang_pred"] for r in languages(docs, one).orderBy("doc_id").collect()] == ["und"] * 3 + ["en"]


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/x'>menu {0}</a></nav><div class='ad'>buy {0}</div><article>"
        "<h1>Head {0}</h1><p>First &amp; <b>bo</b>ld text of page {0}, long enough to count.<p>Second\n  part {0}.</article>"
        "<script>var x = '</p>';</script><footer>&copy; {0}</footer></body></html>"
    )
    rows = [(i, f"http://host/{i}", page.format(i)) for i in range(60)] + [(60, None, None), (61, "", ""), (62, "", "<p")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    out = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert out[7] == "Head 7 First & bold text of page 7, long enough to count. Second part 7."
    assert out[60] == "" and out[61] == "" and len(out) == 63
    assert main_text(pages.limit(0)).count() == 0
    plain = pages.where("page_id < 9").withColumn("page_id", F.col("page_id") + 100)
    plain = plain.withColumn("html", F.regexp_replace("html", "<(/?)article>", "<$1div>"))
    both = {r["page_id"]: r["text"] for r in main_text(pages.union(plain)).collect()}
    assert [both[i + 100] for i in range(9)] == [out[i] for i in range(9)]


def test_few_marked_pages_among_many_are_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(page_text, "SAMPLE_PAGES", 10)
    marked = "<nav>menu</nav><article><p>Text of a page, long enough to count.</article>"
    rows = [(f"http://host/{i}", marked if i % 100 == 0 else "<!-- <article> --><p>Other text") for i in range(4000)]
    assert trained(spark.createDataFrame(rows, "url string, html string")).trees


def test_marked_pages_are_those_with_labels():
    pages = ["", "<p>a", "<main>a", "<!-- <article> -->a", "<script><article></script>", "<div title='<main>'>a", "<template><article>a"]
    pages += ["<svg><main>a</main></svg><article>b", "<mainly>a", "<head><title>t</title></head><ARTICLE class='x'>a</ARTICLE>b"]
    assert [marks_article(page) for page in pages] == [article_labels(page_nodes(page)) is not None for page in pages]
    assert sum(map(marks_article, pages)) == 3


@pytest.mark.parametrize(
    "page",
    [
        "<a" * 500_000, "<a b='\"" * 150_000, "<!" * 400_000, "<div class=x>" * 60_000, "<li>x" * 60_000,
        "<div>" * 60_000 + "x" + "</div>" * 60_000, "<p id = 'class=" * 70_000,
    ],
)
def test_broken_pages_are_read_in_one_pass(page):
    started = time.monotonic()
    node_features(page_nodes(page))
    assert time.monotonic() - started < 30


def test_a_tag_without_an_end_hides_no_text_before_it():
    texts = [x for node in page_nodes("<p title=it's>one</p><p id='a>b' \">two</p><a href=\"x>three") for x in node.parts if x]
    assert texts == ["one", "two"]
