"""Ranked search, phrases and main texts against plain versions of the same rules.  All
texts and pages are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import main_text, phrases, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, n int, score string"


def _texts(seed, n, vocabulary=60):
    """Texts of words with very different frequencies, some copied, some odd."""
    rng = random.Random(seed)
    words = [f"W{i}" if i % 7 == 0 else f"é{i}" if i % 5 == 0 else f"w{i}" for i in range(vocabulary)]
    texts = [" ".join(words[int(vocabulary * rng.random() ** 3)] + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.choice([3, 20, 80]))) for _ in range(n)]
    return [*texts, *texts[:5], texts[7] * 40, None, "", " \n", "...", "w1"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts(5, 250)
    rows = [(i, t, ["en", "de", None][i % 7 % 3], 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (3, "w1 w2", "en", None, None)], DOCS).repartition(5)


def _ranked(docs, items, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(d, Counter(term.findall((t or "").translate(LOWER)))) for d, t in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            factor = 75 + 25 * c.total() * n_docs // length
            shares = ((w, 10**9 * c[w] // (1000 * c[w] + 12 * factor)) for w in term.findall((text or "").translate(LOWER)) if w in c)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * share for w, share in shares)
            if score:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("trie_docs, leaf, block", [(16384, 48, 512), (60, 4, 512), (60, 4, 3)])
def test_ranked_search_equals_scoring_every_document(spark, docs, monkeypatch, trie_docs, leaf, block):
    monkeypatch.setattr(ranked_search, "TRIE_DOCS", trie_docs)
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", leaf)
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    items = [(i, t) for i, t in enumerate(_texts(6, 8))] + [(None, "w50 w51")]
    table = spark.createDataFrame([(*r, "x") for r in [*items, items[0]]], "item_id int, text string, rank string")
    found = sorted(map(tuple, ranked_search.rank_documents(docs, table, top=7).collect()), key=repr)
    assert found == _ranked([(r.doc_id, r.text) for r in docs.collect()], items, 7)


def test_a_trie_walk_leaves_subtrees_out():
    """Items of one rare word each: few leaves are scored, and the best are found."""
    rng, n = np.random.default_rng(1), 4000
    terms = np.stack([np.arange(n) // 40, np.full(n, 100)], axis=1).ravel()
    queries = ranked_search.Queries(list(range(5)), np.arange(101), np.eye(5, 101, dtype=np.int64), 4000, 8000, np.full(101, 9))
    trie = ranked_search.DocumentTrie(np.arange(0, 2 * n + 1, 2), terms, rng.integers(1, 9, 2 * n), np.full(n, 100), np.arange(n))
    scored, score = [], trie.score
    trie.score = lambda queries, items, low, high, best: (scored.append(high - low), score(queries, items, low, high, best))
    best = ranked_search.Best(5, 20)
    trie.search(queries, best)
    best.settle()
    assert sum(scored) < 0.1 * n and best.rows.shape[1] == 100
    assert all(doc // 40 == item for item, _, doc in best.rows.T)


def test_ranked_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "w1"), (2, None)], "item_id int, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def _collocations(rows, min_count, top, absorbed=100):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        inside = {q[i : i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= absorbed * c[q[i : i + k]]}
        scores = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * c[p] * totals[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            scores.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("min_count, index_words, absorbed", [(5, 1 << 20, 100), (2, 200, 100), (3, 1 << 20, 60)])
def test_collocations_equal_counting_every_phrase(docs, monkeypatch, min_count, index_words, absorbed):
    monkeypatch.setattr(phrases, "INDEX_WORDS", index_words)
    found = sorted(map(tuple, phrases.collocations(docs, min_count, top=300, absorbed=absorbed).collect()))
    assert len(found) > 50 and found == _collocations([(r.text, r.lang) for r in docs.collect()], min_count, 300, absorbed)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_a_full_bitmap_changes_nothing(docs, monkeypatch):
    monkeypatch.setattr(phrases, "_marked", lambda bitmap, hashes: np.ones(len(hashes), bool))
    assert sorted(map(tuple, phrases.collocations(docs, 5, top=300).collect())) == _collocations([(r.text, r.lang) for r in docs.collect()], 5, 300)


def test_phrase_scores_beyond_64_bits(spark):
    rows = spark.createDataFrame([("a b", "en")], "text string, lang string").selectExpr("explode(array_repeat(text, 3)) text", "lang")
    assert [tuple(r) for r in phrases.collocations(rows, 3).collect()] == [("en", 1, "a b", 3, 3, 3, 6, 2000)]


@pytest.fixture(scope="module")
def labeller():
    return main_text.train_labeller()


def test_block_labels_on_held_out_pages(labeller):
    maker, right, n = main_text.PageMaker(4321), 0, 0
    for _ in range(300):
        page, main = maker.page()
        blocks = main_text.leaf_blocks(page)
        (scores,) = labeller.scores([main_text.block_vectors(blocks)])
        right += sum((s > 0) == (b.text in main) for b, s in zip(blocks, scores, strict=True))
        n += len(blocks)
    assert right >= 0.99 * n


LOREM = "Lorem ipsum dolor sit amet, consectetur adipiscing elit. Sed do eiusmod tempor incididunt ut labore."
PAGES = {
    f'<nav><a>One</a></nav><article><h1>T &amp; U</h1><p>A\n 1 <b>bo</b>ld<br>x<p>B &eacute;&nbsp;{LOREM}<div class="ad">{LOREM}</div><p>C</article><footer>{LOREM}': f"T & U A 1 bold x B é {LOREM} C",
    f'<title>t</title><div id="cookie-notice">{LOREM}</div><div class="PostContent"><h2>T</h2><script>"</p>"</script><p>{LOREM}</p></div><div class="comments"><p>{LOREM}</p></div>': f"T {LOREM}",
    f"<p>{LOREM}</p><!-- <p>no</p> --><p>{LOREM}</p>": f"{LOREM} {LOREM}",
    f"<main><p>{'word ' * 200_000}</p></main>": ("word " * 200_000).strip(),
    "": "", "<div></div>": "", "<nav>Home</nav>": "", "<": "", "<p class=": "",
}


def test_main_text_of_pages(spark, labeller):
    rows = [(i, page, "m", i) for i, page in enumerate(PAGES)] + [(-1, None, None, None), (0, next(iter(PAGES)), "m", 0)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, html string, main_text string, text int"), labeller)
    assert found.columns == ["page_id", "html", "main_text", "text", "_main_text"]
    texts = [(r.page_id, r._main_text) for r in found.collect()]
    expected = [(i, text) for i, text in enumerate(PAGES.values())]
    assert sorted(texts) == sorted([*expected, (-1, ""), expected[0]])
    assert main_text.extract_main_text(found.limit(0).select("html"), labeller).count() == 0


def test_gradients_equal_differences():
    """The training's gradients against the change of the loss for small steps."""
    maker, network = main_text.PageMaker(3), main_text.BlockLabeller(5)
    network.weights = {name: w.astype(np.float64) for name, w in network.weights.items()}
    examples = [main_text.leaf_blocks(maker.page()[0]) for _ in range(3)]
    blocks, lengths = main_text.joined([main_text.block_vectors(e) for e in examples]), np.array([len(e) for e in examples])
    labels = np.arange(lengths.sum()) % 3 == 0

    def loss():
        scores, _ = network._forward(blocks, lengths, keep=False)
        flat = scores[np.arange(scores.shape[1]) < lengths[:, None]].astype(float)
        return float(np.mean(np.log1p(np.exp(flat)) - labels * flat))

    found = network.gradients(blocks, lengths, labels.astype(np.float32))
    for name, gradient in found.items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        old, sides = network.weights[name][at], []
        for step in (1e-2, -1e-2):
            network.weights[name][at] = old + step
            sides.append(loss())
        network.weights[name][at] = old
        assert (sides[0] - sides[1]) / 2e-2 == pytest.approx(float(gradient[at]), rel=0.02, abs=1e-5), name
