"""Operators on pages, archives and token totals."""

import time

import pytest
from pyspark.sql import functions as F

from starmart.llm.fixity import audit_replica, warc_record, with_offsets
from starmart.llm.token_rollups import TokenRollup
from starmart.llm.url_templates import judge_urls
from starmart.session import work_path

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/es/ok/never")]


ARTICLE = " ".join(f"word{i}" for i in range(60))


def test_urls_follow_the_longest_rule_then_the_template(spark):
    urls = ["http://www.Example.ORG/es/1?x", "https://example.org/en/a#b", "no scheme", None, "http://notorg/", "http://org"]
    rows = [(i, u, None, "clash") for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://shop.example.com/spam/{i}/", 0, None) for i in range(60)]
    rows += [(200 + i, f"http://shop.example.com/blog/{i}.html?ref=http://x", 1, None) for i in range(60)]
    rows += [(300 + i, f"http://shop.example.com/spam/{i}", None, None) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label int, host string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert len(found) == len(rows)
    assert tuple(found[0])[:5] == (0, "www.example.org", "/es/1", "example.org/es/", "block")
    assert tuple(found[1])[:5] == (1, "example.org", "/en/a", "org/", "allow")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (2, 3, 5)] == [("", "", None), ("", "", None), ("org", "", None)]
    assert found[4].rule is None
    assert {found[300 + i].verdict for i in range(5)} == {"block"}
    assert {found[200 + i].verdict for i in range(60)} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_many_values_in_one_place_become_a_wildcard(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(1000 + i))
    rows = [(i, f"http://a.example/post/{name(i)}", 1) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label int")
    assert {r.template for r in judge_urls(pages, []).collect()} == {"/post/*"}


@pytest.mark.parametrize("sections", [19, 20, 60])
def test_a_bad_section_is_blocked_however_many_a_host_has(spark, sections):
    name = lambda i: "s" + "".join(chr(97 + int(d)) for d in str(100 + i))
    paths = [(f"{name(i)}/{k}", int(k != i % 12)) for i in range(sections) for k in range(12)]
    paths += [(f"casino/{k}", 0) for k in range(12)] + [("casino/new7", None), ("unseen/7", None)]
    numbers = [(f"{k}/x", 0) for k in range(12)] + [(f"{name(i)}/x", 1) for i in range(sections) for _ in range(12)]
    rows = [(f"http://a.example/{p}", label) for p, label in paths] + [(f"http://b.example/{p}", label) for p, label in numbers]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, label int")
    found = judge_urls(pages, []).collect()
    assert len(found) == len(rows)
    blocked = {r.path for r in found if r.verdict == "block"}
    assert blocked == {f"/casino/{k}" for k in range(12)} | {"/casino/new7"} | {f"/{k}/x" for k in range(12)}


@pytest.mark.parametrize("sections", [20, 21, 200])
def test_few_labels_decide_alike_at_every_number_of_sections(spark, sections):
    name = lambda i: "s" + "".join(chr(97 + int(d)) for d in str(100 + i))
    rows = [(f"{name(i)}/{k}", int((i + 7 * k) % 10 > 2)) for i in range(sections) for k in range(10)]
    rows += [(f"casino/{k}", 0) for k in range(6)] + [(f"casino24/{k}", 0) for k in range(20)]
    rows += [(f"news24/{k}", 1) for k in range(20)] + [(f"user{k}/pills/x", 0) for k in range(40)] + [(f"user{k}/blog/x", 1) for k in range(40)]
    pages = spark.createDataFrame([(i, f"http://a.example/{p}", label) for i, (p, label) in enumerate(rows)], "page_id long, url string, label int")
    blocked = {r.path for r in judge_urls(pages, []).collect() if r.verdict == "block"}
    assert blocked == {f"/{p}" for p, _ in rows if p.startswith("casino") or "/pills/" in p}


def changes(spark, *rows):
    return spark.createDataFrame(rows, "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long")


def test_token_totals_follow_signed_changes_once(spark):
    rollup = TokenRollup(spark, work_path(spark, "rollup-test"))
    assert rollup.totals().count() == 0
    first = changes(spark, ("s", "en", "v1", "insert", 10, None), ("s", "en", "v1", "insert", 5, None), (None, "en", "v1", "insert", None, None))
    assert rollup.commit("a", first) and not rollup.commit("a", first)
    rollup.commit("b", changes(spark, ("s", "en", "v1", "revise", 12, 10), ("s", "en", "v1", "delete", 5, None), ("s", "en", "v1", "?", 9, 9)))
    rollup.commit("empty", changes(spark, *first.limit(0).collect()) if first.limit(0).collect() else first.limit(0))
    assert {tuple(r) for r in rollup.totals().collect()} == {("s", "en", "v1", 1, 12), (None, "en", "v1", 1, 0)}
    with pytest.raises(ValueError):
        rollup.commit("a/b", first)


def test_a_batch_that_stopped_before_its_commit_does_not_count(spark):
    rollup = TokenRollup(spark, work_path(spark, "rollup-test"))
    batch = changes(spark, ("s", "en", "v1", "insert", 10, None))
    batch.selectExpr("source", "lang", "tokenizer", "1L n_docs", "10L n_tokens").write.parquet(f"{rollup.folder}/changes/left-over")
    folder, files = rollup._path("commits", "a")  # a commit that stopped before its marker
    files.mkdirs(folder)
    assert rollup.totals().count() == 0
    assert rollup.commit("a", batch)
    assert [tuple(r) for r in rollup.totals().collect()] == [("s", "en", "v1", 1, 10)]


def test_audit_finds_exactly_the_damaged_records(spark):
    """Replicas are made from generated records; the damage is made up for the test."""
    pages = spark.range(400).select(
        F.concat(F.lit("f"), F.floor(F.col("id") / 150)).alias("archive"), "id",
        warc_record(F.lit("http://a.example/"), F.repeat(F.col("id").cast("string"), 50), F.col("id")).alias("record"),
    )
    original = with_offsets(pages, "archive", "id", "record")
    for small in (500, 1 << 20):
        assert audit_replica(original, original, small).count() == 0
        changed = F.when(F.col("id") == 7, F.lit(b"?")).otherwise(F.col("record"))
        replica = original.filter("id != 200").withColumn("record", changed)
        extra = original.filter("id = 399").withColumn("offset", F.col("offset") + 1_000_000)
        places = {r.id: (r.archive, r.offset) for r in original.collect()}
        found = {(r.archive, r.offset): r.status for r in audit_replica(original, replica.union(extra), small).collect()}
        assert found == {
            places[7]: "changed", places[200]: "missing", (places[399][0], places[399][1] + 1_000_000): "extra"}
    assert audit_replica(original.limit(0), original.limit(0)).count() == 0


def test_audit_of_null_and_repeated_records(spark):
    rows = [(None, None, None), ("a", 0, b"x"), ("a", 0, b"x"), ("a", 0, b"y")]
    records = spark.createDataFrame(rows, "archive string, offset long, record binary")
    assert audit_replica(records, records).count() == 0
    [row] = audit_replica(records, records.filter("record is null or record != 'y'")).collect()
    assert (row.archive, row.offset, row.status) == ("a", 0, "changed")
