"""Each text operator on small rows with a known or brute-force answer, including
NULLs, empty texts, repeated rows, empty tables and clashing extra columns.  All
texts, names and numbers are made up for the tests."""

import itertools
import os
import random
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import decontamination, line_dedup, near_duplicates, pseudonyms, quality, repeated_passages, sharding, tokenization, toxicity, url_rules
from encore.llm.frames import text_key

DOCS = "doc_id long, text string, key string, bucket int"


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Unrelated texts, copies, near copies, odd rows, and columns whose names the
    operators use themselves."""
    base = {i: _words(i, 120) for i in range(6)}
    near = list(base[0])
    near[60] = "changed"
    shared = _words(99, 60)
    texts = [" ".join(base[i]) for i in range(6)] + [" ".join(near), " ".join(base[0]).upper(), " ".join(base[1])]
    texts += [" ".join(_words(50, 40) + shared + _words(51, 30)), " ".join(_words(52, 7) + shared + _words(53, 90))]
    texts += [None, "", " \n\t", "one two", "One\vTwo"]
    rows = [(i, t, "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[3], None, None)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, nothing):
    found = near_duplicates.with_smallest_id(near_duplicates.near_duplicates(docs)).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(found) == docs.count() and found[0].key in ("k", None)
    assert groups[6] == groups[7] == groups[0] == 0 and groups[8] == 1 and groups[None] == 3
    assert groups[15] == groups[14] == 14
    assert all(groups[i] == i for i in (2, 4, 5, 9, 10, 11, 12, 13))
    assert {r.doc_id: r.n_shingles for r in found}[14] == 1
    kept = [r.doc_id for r in near_duplicates.keep_one_each(docs).collect()]
    assert not {6, 7, 8, 15} & set(kept) and {0, 1, 2, 11, 12, 13, 14} <= set(kept)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_with_unusually_few_equal_minima(spark):
    """Pairs at exactly 0.75 similarity, with 56 to 60 % of their minima equal."""
    rows = []
    for seed in (171, 9634, 15269):
        text = _words(seed, 39)
        rows += [(2 * seed, " ".join(text)), (2 * seed + 1, " ".join([*text[:19], "changed", *text[20:]]))]
    found = near_duplicates.with_smallest_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 2 * 2 for i, _ in rows}


def _versions(count):
    """Made-up versions of one text, from hardly to widely changed, some with a change in common."""
    random.seed(5)
    base = _words(8, 200)
    for i in range(count):
        text = list(base)
        for at in random.sample(range(200), i % 16):
            text[at] = f"new{i if at % 3 else i % 7}x{at}"
        yield i, " ".join(text)


def test_near_duplicates_among_many_versions_of_a_text(spark):
    rows = list(_versions(220))
    found = near_duplicates.with_smallest_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for _, t in rows]
    smallest = list(range(len(rows)))
    for i, j in itertools.combinations(smallest[:], 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((smallest[i], smallest[j]))
            smallest = [low if s == high else s for s in smallest]
    assert len(set(smallest)) > 10
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(smallest))


def test_members_with_too_little_in_common_do_not_meet():
    signature = bytes(near_duplicates.BANDS * near_duplicates.ROWS)
    members = [{"component": i, "node": i, "size": 100, "common": common, "signature": signature} for i, common in enumerate([90, 86, 85, 40])]
    kind = pa.struct([("component", pa.int64()), ("node", pa.int64()), ("size", pa.int64()), ("common", pa.int64()), ("signature", pa.binary())])
    block = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([0]), pa.array([0]), pa.array([members], pa.list_(kind))], ["bucket", "a", "b", "members"])
    (found,) = near_duplicates._undecided(iter([block]))
    assert sorted(found["node"].to_pylist()) == [0, 1]


def test_components_of_few_links_need_few_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        found = near_duplicates.components(spark.range(20, numPartitions=4).selectExpr("id AS x", "id + 1 AS y"))
        assert found.rdd.getNumPartitions() <= 2
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(21)}
    finally:
        spark.conf.unset(name)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100)], "x long, y long")
    found = {r.node: r.component for r in near_duplicates.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_repeated_passages(docs, nothing):
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages.repeated_passages(docs).collect()}
    assert found[9] == [(40, 100)] and found[10] == [(7, 67)]
    assert found[1] == found[8] == [(0, 120)]
    assert found[6] == [(0, 60), (61, 120)]
    assert not {4, 5, 11, 12, 13, 14} & set(found)
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_repeated_passages_around_a_frequent_phrase(spark):
    """Pairs of texts share six words on both sides of a phrase that all texts hold."""
    phrase, texts = _words(7, 42), []
    for i in range(600):
        left, right = _words(10_000 + i // 2, 6), _words(20_000 + i // 2, 6)
        texts.append((i, " ".join(_words(30_000 + i, 12) + left + phrase + right + _words(40_000 + i, 12))))
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        found = repeated_passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found} == {i: [(12, 66)] for i in range(600)}


def test_repeated_passages_finds_every_occurrence(spark):
    """A passage stands ten times in one text and once in another, for 20 such pairs."""
    texts, expected = [], {}
    for i in range(20):
        passage, often, low = _words(i, 60), [], []
        for j in range(10):
            often += _words(1000 + 10 * i + j, 9)
            low.append(len(often))
            often += passage
        texts += [(2 * i, " ".join(often)), (2 * i + 1, " ".join(_words(5000 + i, 30) + passage + _words(6000 + i, 30)))]
        expected |= {2 * i: [(n, n + 60) for n in low], 2 * i + 1: [(30, 90)]}
    found = repeated_passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found} == expected


def test_line_dedup_drops_common_lines_everywhere(spark, nothing):
    rows = [(i, f"Unique {i}\n  Shared LINE\t\n\nlast {i % 2}", "k", 1) for i in range(4)] + [(9, None, "k", 1), (10, "", "k", 1), (11, "shared line", "k", 1)]
    found = {r.doc_id: r for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS), min_docs=4).collect()}
    assert found[0].text == "Unique 0\n\nlast 0" and (found[0].n_lines, found[0].n_dropped) == (4, 1)
    assert found[11].text == "" and found[11].n_dropped == 1
    assert found[9].text is None and found[9].n_lines == 1 and found[10].text == ""
    assert found[0].key == "k"
    assert line_dedup.dedup_lines(nothing).count() == 0


def test_line_runs_merge_levels_and_keep_counts(spark):
    runs = line_dedup.LineRuns(spark, min_docs=5, fanout=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([(1,), (2,)], "key long"))
        assert all(len(level) < 2 for level in runs.levels)
    runs.add(spark.createDataFrame([(3,)], "key long"))
    assert {r.key for r in runs.common().collect()} == {1, 2}


BENCHMARK = "Yesterday Alice bought 12 apples and gave Bob 5 kg of them before walking 12 miles to the old market with Carol."


def test_decontamination_checks_slots(spark, nothing):
    items = spark.createDataFrame([(1, BENCHMARK), (2, "too short"), (3, None)], "item_id int, text string")
    other = BENCHMARK.replace("Alice", "Dora").replace("12", "7").replace("Bob", "Emil").replace("5 kg", "3 kg")
    texts = [f"Some words. {BENCHMARK} More words.", other, other.replace("7 miles", "9 miles").replace("Carol", "Dora"), "too short", None, ""]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], DOCS)
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}
    assert kept == {2, 3, 4, 5}
    assert decontamination.drop_contaminated(nothing, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 6


def test_decontamination_finds_a_part_of_a_long_item(spark):
    item, other = _words(31, 300), _words(32, 300)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    texts = [other[:100] + item[120:180] + other[100:], other[:100] + item[120:150] + other[100:], item[100:130] + other + item[200:230]]
    found = decontamination.benchmark_matches(spark.createDataFrame([(" ".join(t),) for t in texts], "text string"), benchmark).collect()
    assert len(found) == 1 and found[0].coverage == pytest.approx(53 / 293)


def test_decontamination_of_text_without_spaces(spark):
    rng = random.Random(5)
    item, other = ("".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n)) for n in (40, 400))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, other[:90] + item + other[90:]), (2, other)], "doc_id long, text string")
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [2]


def test_pseudonyms_stay_valid_and_linked(spark):
    key = b"test"
    for size in (1, 2, 7, 100, 999):
        assert sorted(pseudonyms.permute(i, size, key, "t") for i in range(size)) == list(range(size))
    text = "Card 4111111111111111 or 4111 1111 1111 1111, born 1987-06-30 (30/06/1987), a.b7@mail.test, 10.1.2.3, v4.0."
    new, n = pseudonyms.pseudonymize(text, key)
    words, old = new.replace(",", "").split(), text.replace(",", "").split()
    assert n == 6 and words[1] == "".join(words[3:7]) != old[1] and pseudonyms._luhn(words[1][:-1]) == int(words[1][-1])
    year, month, day = words[8].split("-")
    assert words[9] == f"({day}/{month}/{year})" and words[8] != old[8]
    assert pseudonyms.pseudonymize("4111111111111112 2021-02-30 999.1.1.1", key) == ("4111111111111112 2021-02-30 999.1.1.1", 0)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, text)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymize_documents(docs, key).collect()} == {1: None, 2: "", 3: new}


def test_a_date_has_one_pseudonym_in_all_notations():
    key, seen = b"k" * 32, set()
    for i in range(0, 73_000, 37):
        day = date(1900, 1, 1) + timedelta(i)
        new = date.fromisoformat(pseudonyms.pseudonymize(day.isoformat(), key)[0])
        seen.add(new)
        for notation in ["%d.%m.%Y", "%d/%m/%Y"] + ["%m/%d/%Y"] * (day.day > 12):
            assert pseudonyms.pseudonymize(day.strftime(notation), key)[0] == new.strftime(notation)
    assert len(seen) == len(range(0, 73_000, 37))


def test_pseudonyms_miss_no_value(spark):
    """Values of one-digit parts, and values inside or behind what looks like another
    kind.  All numbers are made up or public examples."""
    key, card = b"test", "4111 1111 1111 1111"
    new_card, new_account = (pseudonyms.pseudonymize(v, key)[0] for v in (card, "AT61 1904 3002 3457 3201"))
    assert new_card != card
    texts = ["ask 8.8.8.8 first", "ask 8.8.8.8 first, 10 times", f"NR12 {card}", f"1234 {card}", f"AT61 1904 3002 3457 3201 {card}"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.pseudonymize_documents(docs, key).collect()}
    assert found[0][1] == 1 and found[0][0] != texts[0] and found[1] == (found[0][0] + ", 10 times", 1)
    assert found[2] == (f"NR12 {new_card}", 1) and found[3] == (f"1234 {new_card}", 1)
    assert found[4] == (f"{new_account} {new_card}", 2)


def test_tokenization_equals_the_library_and_decodes(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(3)
    odd = ["", "aaaaaaa hahaha", "It's we'LL 123", "ΣΑΣ İx é é", "a<|endoftext|>b", "\x85 日本 😀!!", "x" * 5000]
    odd += ["".join(rng.choice("abcdeilnorst'. 1é") for _ in range(200)) for _ in range(200)]
    rows = spark.createDataFrame([*enumerate(odd), (-1, None)], "doc_id long, text string")
    automaton = tokenization.word_automaton()
    found = tokenization.decode_documents(tokenization.encode_documents(rows, automaton), automaton).collect()
    for r in found:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.tokens == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert tokenization.encode_documents(docs, automaton).columns == [*docs.columns, "tokens"]


def test_sharding_places_every_row(docs, nothing, spark):
    rows = docs.unionByName(spark.range(600).select("id", F.lit("the same text").alias("text"), F.lit("k").alias("key"), F.lit(1).alias("bucket")).withColumnRenamed("id", "doc_id"))
    found = sharding.pack_shards(rows, shards=4).collect()
    assert len(found) == rows.count()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(4)]
    assert max(sizes) < 1.1 * min(sizes)
    assert sharding.pack_shards(nothing).count() == 0


def test_url_rules_longest_wins(spark):
    rules = [("test", "/", "block"), ("a.test", "/en/", "allow"), ("a.test", "/en/x", "block"), (None, "/", "block")]
    urls = ["http://A.test/en/1", "http://b.a.test/en/xy?q", "http://test", "https://c.test/#f", "http://mytest/", None, "no url", "http://ba.test/en/"]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULES_SCHEMA), default="allow").collect()
    assert len(found) == 9
    by_page = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert by_page[0] == ("a.test", "/en/1", "a.test/en/", "allow")
    assert by_page[1] == ("b.a.test", "/en/xy", "a.test/en/x", "block")
    assert by_page[2] == ("test", "", None, "allow") and by_page[3] == ("c.test", "/", "test/", "block")
    assert by_page[4][2:] == (None, "allow") and by_page[5] == by_page[6] == ("", "", None, "allow")
    assert by_page[7] == ("ba.test", "/en/", "test/", "block")
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, url_rules.RULES_SCHEMA)).count() == 0


def test_quality_statistics_and_outliers(spark):
    text = "a b c d e x a b c d e\nline #1\nline #1\n \n"
    odd = spark.createDataFrame([(1, text, "k"), (2, None, "k"), (3, "", "k")], "doc_id long, text string, words string")
    found = {r.doc_id: r for r in quality.text_statistics(odd).collect()}
    assert [found[1][c] for c in quality.STATISTICS[:5]] == [15, 23, 2, 1, 10] and found[2].n_words == found[3].n_words == 0
    assert found[1].words == "k"
    rows = [(i, " ".join(_words(i, 80 + i % 40)), "en", None) for i in range(300)] + [(1000, " ".join(w + "$$$" for w in _words(1, 90)), "en", None)]
    judged = quality.reject_outliers(quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).collect()
    assert {r.doc_id for r in judged if r.outlier} == {1000}


def test_toxicity_on_held_out_rows(spark, nothing):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words, toxic = _words(1000 + i, 40), i % 5 == 0
        if toxic:
            words[5] = rng.choice(["badword", "badworded", "badwordish"])
            words[20] = rng.choice(["badword", "worseword"])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_toxicity(table, table.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id % 3 = 1"), index).collect()
    right = sum((r.toxicity >= toxicity.REJECT) == bool(r.toxic) for r in scored)
    assert right >= 0.97 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert all(r.toxicity < 0.1 for r in toxicity.score_toxicity(odd, index).collect())
    empty = toxicity.fit_toxicity(nothing, nothing.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score_toxicity(odd, empty).count() == 3


def test_nearest_examples_equal_brute_force():
    import numpy as np

    rng = np.random.default_rng(2)
    examples = [(i, i % 2, np.sort(rng.choice(40, 6, replace=False)), rng.integers(1, 4, 6)) for i in range(500)]
    index = toxicity.build_index(np.arange(40, dtype=np.uint64), rng.uniform(0.5, 3, 40), examples)
    rows = np.repeat(np.arange(500), 6)
    terms, counts = (np.concatenate([e[k] for e in examples]) for k in (2, 3))
    vectors = np.zeros((500, 40))
    vectors[rows, terms] = index.vectors(500, rows, terms, counts)
    cosines = vectors @ vectors.T
    place = {int(i): at for at, i in enumerate(index.ids)}
    for own in (None, np.array([place[i] for i in range(500)])):
        if own is not None:
            np.fill_diagonal(cosines, 0)
        for row, (best, scores) in zip(cosines, index.nearest(500, rows, terms, counts, 10, own), strict=True):
            assert np.allclose(scores, np.sort(row)[::-1][:10]) and np.allclose(row[index.ids[best]], scores)


def test_text_key_follows_the_content(spark):
    rows = spark.createDataFrame([("a",), (None,), ("",)], "text string")
    keys = [tuple(r[0]) for r in rows.select(text_key(F.col("text"))).collect()]
    assert keys[1] == keys[2] != keys[0]
