"""The training-text operators on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitrina.llm import (
    attention_lm, components, decontamination, fingerprints, html_extraction, jaccard_join, language_id, line_dedup, mixing, quality, sharding)

SCHEMA = "doc_id long, text string, lang string, source string, shard int, score double, links int"
WORDS = [f"w{i}" for i in range(400)]


def made_up(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank, one-word and very long texts, repeated rows, clashing names."""
    base = made_up(1, 60)
    rows = [(1, base, "en", "a"), (2, base + " end", "en", "a"), (3, base, None, None), (3, base, None, None), (4, "", "en", "b"), (5, None, "de", "b"),
            (6, " \t\n ", "de", "a"), (7, "word", "de", "a"), (8, made_up(2, 30_000), "en", "c"), (None, base, "en", "a"), (None, None, None, None), (9, "1234 !!", "en", "a")]
    return spark.createDataFrame([(*r, 1, 0.5, 3) for r in rows], SCHEMA).repartition(3)


OPERATORS = {
    "language": lambda d: language_id.identify(d, language_id.train(d)),
    "benchmark": lambda d: decontamination.contaminated_documents(d, d.withColumnRenamed("doc_id", "item_id")),
    "quality": lambda d: quality.grade(d, quality.train(d, d.select("doc_id", F.expr("length(text) % 3").alias("grade")))),
    "attention": lambda d: attention_lm.score_texts(d, d),
    "pages": lambda d: html_extraction.extract_text(d.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"), "score")),
    "jaccard": jaccard_join.jaccard_components,
    "fingerprints": fingerprints.fingerprint_report,
    "mixing": mixing.mix_sources,
    "shards": sharding.shard_documents,
    "lines": line_dedup.dedup_lines,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_odd_and_empty_tables(odd, name, monkeypatch):
    monkeypatch.setattr(attention_lm.fit, "__defaults__", (3, 0))
    result = OPERATORS[name](odd).collect()
    if name not in ("benchmark", "mixing"):
        assert len(result) == odd.count()
    assert OPERATORS[name](odd.where("false")).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (7, 7), (None, 3)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_jaccard_components_match_brute_force(spark):
    draw, rows = random.Random(3), []
    for family in range(12):
        base = made_up(family, 70).split()
        for _ in range(25):
            words = list(base)
            for _ in range(draw.randrange(5)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            rows.append((len(rows), " ".join(words).upper()))
    sets = [{tuple(t.lower().split()[i : i + 5]) for i in range(len(t.split()) - 4)} for _, t in rows]
    low = list(range(len(rows)))
    links = [(i, j) for i in low for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (len(sets[i]), low[i]) for i in range(len(rows))}


def test_benchmark_items_are_found_with_other_values(spark):
    item = "A train leaves the old station with 12 waggons and meets Anna after 40 km so how many waggons are left when 12 go"
    moved = item.replace("12", "31").replace("Anna", "Peter").replace("40", "77")
    torn = item.replace("with 12", "with 31").replace("40", "77")
    rows = [(1, f"{made_up(1, 40)}. {item}. {made_up(2, 40)}"), (2, f"{made_up(3, 40)}.\n{moved}\n{made_up(4, 9)}"), (3, made_up(5, 90)), (4, torn)]
    found = decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    got = {r.doc_id: r.new_values for r in found.collect()}
    assert got.keys() == {1, 2} and got[1] == 0 and got[2] > 0


def matches(spark, item: str, text: str) -> list:
    docs = spark.createDataFrame([(1, f"{made_up(1, 40)}. {text}. {made_up(2, 40)}")], "doc_id long, text string")
    return decontamination.contaminated_documents(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()


def test_items_full_of_values_are_found_as_copies(spark):
    for item in ("Compute 48 / 6 - 3 * 2", "Sort 9 4 7 1 8 2 6 and 31 12 55 40 28 63 then add 5 10 15 20"):
        assert [r.share for r in matches(spark, item, item)] == [1.0]
    assert not matches(spark, "Compute 48 / 6 - 3 * 2", "Compute 48 / 7 - 3 * 2")


def test_items_are_found_although_values_clash(spark):
    item = "A box holds 3 red balls and 5 blue balls so how many balls are in the box when 3 more red balls are put into it"
    assert [r.new_values for r in matches(spark, item, item.replace("holds 3", "holds 8"))] == [1]
    assert [r.new_values for r in matches(spark, item, item.replace("3", "4").replace("5", "4"))] == [2]


def test_edited_text_and_estimates(spark):
    texts = {i: made_up(i, 200 + i) for i in range(40)} | {40: "", 41: "äöü ßé"}
    rows = fingerprints.fingerprint_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    following = dict(zip(sorted(texts, reverse=True), [*sorted(texts, reverse=True)[1:], 41], strict=True))
    for r in rows:
        own, third = texts[r.doc_id], len(texts[r.doc_id]) // 3
        edited = own[: len(own) - third] + texts[following[r.doc_id]][:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = ({tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} if t else set() for t in (own, edited))
        assert abs(r.near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.2


def test_mixing_weights():
    words = np.array([700.0, 200.0, 100.0])
    repeats = mixing.weights(words, 2.0) / (words / words.sum())
    assert repeats.max() / repeats.min() == pytest.approx(2)
    even = mixing.weights(words, entropy=1.0)
    assert -(even * np.log(even)).sum() == pytest.approx(1.0)


def test_mixture_follows_its_weights(spark):
    rows = [(i, made_up(i, 20), "big" if i % 10 else "small") for i in range(4000)]
    got = {r.source: (r.n, r.d) for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert got == {"big": (3600, 3600), "small": (800, 400)}


def test_packing_is_best_fit_decreasing():
    assert sharding.pack(np.array([6, 4, 3]), np.array([1, 2, 2]), 10) == [(6, 0, 1, 0), (4, 0, 1, 0), (4, 1, 2, 1), (3, 0, 2, 1)]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "copy" * 50 if i % 3 == 0 else made_up(i, i % 90)) for i in range(3000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_repeated_lines_go(spark):
    line, other = made_up(1, 60), made_up(2, 60)
    near = line.rsplit(" ", 1)[0] + " changed"
    rows = [(1, f"{line}\nfirst"), (2, f"{other}\n{near}\n\nsecond"), (3, f"{line}\nthird\n{line}")]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: f"{other}\n\nsecond", 3: "third"}


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title></head><body><header>Shop</header><nav><a href='/'>Home</a></nav><div class='content'><h2>Head {0}</h2><p>One &amp; two {0}<p>{1}"
            "<!-- x --></div><div class=\"comments\"><p>Nice</p></div><div>All rights reserved by this made-up shop</div><script>var a='</p>'</script></body></html>")
    rows = [(i, f"https://a.example/{i}", page.format(i, made_up(i, 80))) for i in range(6)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\nOne & two {i}\n{made_up(i, 80)}" for i in range(6)}


def test_labels_of_the_layout_keep_the_article():
    page = "<body><div class='site has-sidebar'>{}<div class='sidebar'><p>Aside</p></div></div></body>"
    for article in ("<article><p>{}</p></article>", "<div class='no-comments'><p>{}</p></div>"):
        pieces, _ = html_extraction.read_page(page.format(article.format(made_up(1, 40))))
        assert [p.text for p in pieces] == [made_up(1, 40)]


def main_texts(spark, pages: list[str]) -> list[str]:
    rows = [(pages.index(page), "https://a.example/", page) for page in pages]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_pages_delivered_twice_and_copies_keep_their_text(spark):
    page = "<html><head><title>{0}</title></head><body><article><p>{1}</p></article><div>All rights reserved</div><nav>{0}</nav></body></html>"
    doubled = [page.format(i // 2, made_up(i // 2, 40)) for i in range(10)]
    assert main_texts(spark, doubled) == [made_up(i // 2, 40) for i in range(10)]
    assert main_texts(spark, [*doubled, page.format(9, made_up(9, 40))])[0] == made_up(0, 40)
    assert main_texts(spark, [page.format(f"<b>{i}</b>", made_up(1, 40)) for i in range(5)]) == [made_up(1, 40)] * 5


def test_headline_and_lead_outside_the_inner_element_stay(spark):
    page = "<html><body><{0}><h1>Head {1}</h1><p>Lead {1}</p><div class='body'><p>{2}</p></div></{0}><div>All rights reserved</div></body></html>"
    for holder in ("article", "div"):
        texts = [made_up(i, 900 if i == 0 else 30) for i in range(5)]
        assert main_texts(spark, [page.format(holder, i, t) for i, t in enumerate(texts)]) == [f"Head {i}\nLead {i}\n{t}" for i, t in enumerate(texts)]


def test_grades_follow_the_ratings(spark):
    rows = [(i, made_up(i, 30) + (" awful" if i % 3 == 0 else " fine" if i % 3 == 2 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.train(docs.where("doc_id < 400"), docs.select("doc_id", (F.col("doc_id") % 3).alias("grade")))
    held = quality.grade(docs.where("doc_id >= 400"), model).groupBy((F.col("doc_id") % 3).alias("g")).agg(F.avg("expected_grade").alias("e")).collect()
    means = {r.g: r.e for r in held}
    assert means[0] + 0.5 < means[1] < means[2] - 0.3


def test_languages_of_unseen_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = language_id.identify(docs.where("doc_id % 4 = 0"), language_id.train(docs.where("doc_id % 4 <> 0")))
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_attention_learns_and_sees_only_the_past():
    draw = np.random.default_rng(0)
    ids = np.tile(draw.integers(0, 4000, 11), 60).astype(np.int16)
    context, targets, use = attention_lm.windows(ids)
    assert use.sum() == len(ids) + 1
    model = attention_lm.fit(context, targets, use, steps=60)
    before, _ = attention_lm.AttentionModel.fresh().run(context, targets, use)
    after, _ = model.run(context, targets, use)
    assert after.sum() > 0.5 * before.sum()
    changed = context.copy()
    changed[:, -1] = 5
    again, _ = model.run(changed, targets, use)
    assert np.allclose(again[:, :-1], after[:, :-1], atol=1e-4)


def test_attention_learns_from_every_text(spark):
    line = made_up(1, 40)
    docs = spark.createDataFrame([(i, line) for i in range(2000)], "doc_id long, text string").repartition(2)
    path = attention_lm.vocabulary_path()
    context, targets, use = attention_lm.windows(attention_lm.Subwords(path).of(line.encode().split()))
    before, _ = attention_lm.AttentionModel.fresh().run(context, targets, use)
    # The start sees next to nothing, so what the model knows comes from the other texts.
    after, _ = attention_lm.train(docs, path, sample=1, steps=1).run(context, targets, use)
    assert after.sum() > 0.7 * before.sum()
