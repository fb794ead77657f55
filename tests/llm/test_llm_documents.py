"""Operators on documents against brute-force versions, on small tables with odd rows."""

import os
import random
import re
from itertools import combinations

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import compression_quality, decontamination, jobs, quality_rules, simhash, substring_dedup
from starmart.llm.byte_bpe import ByteBpe, Codec, token_count
from starmart.llm.jobs import ranks_path

SCHEMA = "doc_id long, text string, lang string, fp string, n_words string, runs int"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts():
    """Random word sequences: copies, near copies, shared passages, empty, null and very long ones."""
    rnd = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "δέλτα", "e", "ζ", "eta.", "theta", "iota", "kappa", "la\nmbda", "mu"]
    some = lambda n: " ".join(rnd.choice(words) + str(rnd.randrange(40)) for _ in range(n))
    passage, long = some(45), some(30_000)
    texts = [some(rnd.randrange(1, 200)) for _ in range(25)]
    texts += [texts[3], texts[3], texts[4] + " end", some(30) + " " + passage, passage + " " + some(9), some(5) + passage]
    texts += [None, "", "   ", "one", long, long + " tail", "same " * 90, "x " * 19, "x " * 20, "x " * 21, passage[:150]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    data = [(i, t, "en", "clash", "clash", 1) for i, t in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(3).cache()


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def naive_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 300 else None
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
        None if repeated is None else len(repeated),
    )


def test_quality_measures_match_a_naive_count(docs, rows, nothing):
    found = {r.doc_id: r for r in quality_rules.score_quality(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        r, naive = found[i], naive_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == naive[:4]
        if naive[4] is not None:
            assert r.n_repeat_words == naive[4]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.score_quality(nothing).count() == 0


def test_rule_order_changes_cost_but_not_the_verdict(docs):
    rules = quality_rules.STYLE_RULES
    ordered = quality_rules.order_rules(docs, rules)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in rules)
    verdicts = [docs.select("doc_id", quality_rules.accepted(F.col("text"), r).alias("k")) for r in (rules, rules[::-1])]
    assert sorted(verdicts[0].collect()) == sorted(verdicts[1].collect())


def naive_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: naive_fingerprint(t) for i, t in rows}
    smallest = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert {i: r.fp & (1 << 64) - 1 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == smallest
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_groups_keep_every_link(spark, monkeypatch):
    """Fingerprints a few bits around two centres, dealt out in slices of four."""
    monkeypatch.setattr(simhash, "SLICE", 4)
    rnd = random.Random(2)
    prints = {c ^ (1 << rnd.randrange(20)) ^ (1 << rnd.randrange(20)) for c in (0, 0x7FFF << 40) for _ in range(40)}
    prints = sorted(prints)
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fp long")
    links = [(r.a, r.b) for r in simhash.close_links(nodes).collect()]
    label = list(range(len(prints)))
    expected = label[:]
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                expected[a] = expected[b] = min(expected[a], expected[b])
    assert label == expected


@pytest.mark.parametrize("window", [20, 7])
def test_repeated_passages_match_a_scan_in_order(docs, rows, window):
    seen, expected = set(), {}
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for at in range(len(words) - window + 1):
            found = tuple(words[at : at + window])
            if found in seen:
                gone.update(range(at, at + window))
            seen.add(found)
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    cut = substring_dedup.remove_repeats(docs, window=window)
    assert cut.columns == [*docs.columns, "deduplicated"]
    assert {r.doc_id: tuple(r.deduplicated) for r in cut.collect()} == expected


def test_passage_removal_of_an_empty_table(nothing):
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_one_row_stays_of_each_group_of_copies(spark):
    """Rows loaded twice and rows without an id are made up for the test."""
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    rows = [(1, text(1)), (1, text(1)), (2, text(1)), (None, text(1)), (None, text(2)), (None, text(2)), (5, text(3)), (4, text(3)), (4, text(4))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == [(1, text(1)), (4, text(3)), (4, text(4)), (None, text(2))]


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    """Repeated and missing ids are made up for the test."""
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    rows = [(3, text(1) + " end"), (3, text(2)), (None, text(3)), (None, text(4)), (1, text(1)), (None, text(2) + " end")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    found = sorted(((r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()), key=str)
    assert found == sorted([(3, "end"), (3, text(2)), (None, text(3)), (None, text(4)), (1, text(1)), (None, "end")], key=str)


def naive_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_benchmark_passages_match_a_window_scan(spark, docs, rows, nothing):
    source = dict(rows)
    items = [
        (1, " ".join(source[2].split()[:30])), (2, source[31 - 3]), (3, "One"), (4, None), (5, "..."), (6, "never seen"),
        (6, " ".join(source[5].split()[:12]).upper()), (7, "same same same"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    index = decontamination.benchmark_index(benchmark)
    found = docs.select("doc_id", decontamination.contamination(spark, F.col("text"), index).alias("c")).collect()
    for r in found:
        words, hit, ids = naive_words(source[r.doc_id]), set(), set()
        for item, text in items:
            w = naive_words(text)
            for window in {tuple(w[i : i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        assert (r.c.n_words, r.c.n_hit, r.c["items"]) == (len(words), len(hit), sorted(ids))
        for m in r.c.matches:
            assert set(range(m.start, m.start + m.words)) <= hit
    short = benchmark.filter("length(text) < 100 or text is null")
    results = []
    for largest in (1 << 20, 109):  # in one pass and in slices
        marked = decontamination.with_contamination(docs, short, "c", largest=largest).select("doc_id", "c").collect()
        results.append({(r.doc_id, r.c.n_words, r.c.n_hit, tuple(r.c["items"]), frozenset(r.c.matches)) for r in marked})
        clean = {r.doc_id for r in marked if r.c.n_hit == 0}
        kept = decontamination.remove_contaminated(docs, short, largest=largest)
        assert {r.doc_id for r in kept.select("doc_id").collect()} == clean
        assert {r.doc_id for r in found if r.c.n_hit == 0} <= clean < set(source)
    assert results[0] == results[1]
    assert decontamination.remove_contaminated(nothing, benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    with pytest.raises(decontamination.BenchmarkTooLarge):
        decontamination.benchmark_index(benchmark, largest=10)


def test_an_item_without_an_id_is_found_but_not_listed(spark):
    benchmark = spark.createDataFrame([(None, "one two"), ("b", "two three")], "item_id string, text string")
    docs = spark.createDataFrame([("one two",), ("one two three",)], "text string")
    found = [r.c for r in decontamination.with_contamination(docs, benchmark, "c").collect()]
    assert [(c.n_hit, c["items"]) for c in found] == [(2, []), (3, ["b"])]


def test_longest_match_is_followed_past_the_window(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    index = decontamination.BenchmarkIndex([("a", passage.encode())], 10)
    [(n, hit, items, matches)] = index.search([f"x y {passage} z".encode()])
    assert (n, hit, items, matches) == (33, 30, ["a"], [{"item_id": "a", "start": 2, "words": 30}])


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(ranks_path())


def test_tokens_equal_those_of_another_library(bpe):
    other = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    rnd = random.Random(1)
    parts = ["a", "the", " the", "aa", "=-", " ", "  ", "\n", "\t", "é", "日本", "🙂", "'s", " 's", "12", "\u0085", "\xa0", "　", "\x1c"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) * rnd.choice([1, 1, 2, 3]) for _ in range(rnd.randrange(1, 12)))
        [ids] = bpe.encode([text])
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == other.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_spans_cover_characters_split_over_tokens(bpe):
    text = "né 𒀀 x"
    [ids] = bpe.encode([text])
    spans = bpe.spans(ids)
    assert spans[0][0] == 0 and spans[-1][1] == len(text)
    assert len(spans) > len(text.split())
    assert all(a < b <= len(text) for a, b in spans)


def test_encoding_columns_round_trip(spark, docs, rows, nothing):
    codec = Codec(spark, ranks_path())
    ids = docs.select("doc_id", "text", codec.encode(F.col("text")).alias("ids"))
    found = ids.select("*", codec.decode(F.col("ids")).alias("bytes"), token_count(F.col("ids")).alias("n")).collect()
    assert len(found) == len(rows)
    assert all(r.bytes == (r.text or "").encode() and r.n * 4 == len(r.ids) for r in found)
    assert nothing.select(codec.encode(F.col("text"))).count() == 0


def test_token_totals_cover_every_document(spark, tmp_out):
    """The labels are made up for the test."""
    rows = [(1, "a", "en", "one two three", 13), (2, "a", "en", "four", 4), (3, "b", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, n_chars long")
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    found = {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in jobs.token_totals(spark, tmp_out).collect()}
    assert found == {("a", "en"): (2, 4), ("b", None): (1, 0)}


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = compression_quality.fit(docs, labels.filter(~held_out), "quality")
    scored = docs.join(labels.filter(held_out), "doc_id").select(
        "quality", compression_quality.quality_score(F.col("text"), model).alias("score")
    )
    rows = scored.collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) > 0.97 * len(rows)


def test_classifier_without_usable_labels_and_on_odd_texts(spark, docs, rows):
    labels = spark.createDataFrame([(1, 1), (2, None), (99, 0)], "doc_id long, quality int")
    model = compression_quality.fit(docs, labels, "quality")
    scores = docs.select(compression_quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert len(scores) == len(rows) and all(0 <= r.s <= 1 for r in scores)
