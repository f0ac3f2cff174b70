"""Near copies against comparisons of every two texts, and the stages that drop them. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from vitrina.llm import decontamination, jaccard_join, line_dedup

WORDS = [f"w{i}" for i in range(300)]


def edited_copies(families: int, copies: int, words: int, edits: int) -> list[str]:
    draw, found = random.Random(5), []
    shared = draw.choices(WORDS, k=words // 2)
    for _ in range(families):
        base = shared + draw.choices(WORDS, k=words - words // 2)
        for _ in range(copies):
            text = list(base)
            for _ in range(draw.randrange(edits)):
                text[draw.randrange(words)] = draw.choice(WORDS)
            found.append(" ".join(text))
    draw.shuffle(found)
    return found


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(a: set, b: set) -> bool:
    return 100 * len(a & b) >= 75 * len(a | b)


@pytest.mark.parametrize("count_links", [True, False])
def test_components_over_many_small_groups(spark, monkeypatch, count_links):
    monkeypatch.setattr(jaccard_join, "_GROUP", 6)
    texts = edited_copies(8, 25, 60, 5)
    sets = [shingles(t) for t in texts]
    low, degree = list(range(len(texts))), [0] * len(texts)
    links = [(i, j) for i in range(len(texts)) for j in range(i) if linked(sets[i], sets[j])]
    while True:
        before = list(low)
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
        if low == before:
            break
    distinct = {frozenset(s) for s in sets}
    degree = [sum(linked(s, o) for o in distinct if o != s) for s in sets]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in jaccard_join.jaccard_components(docs, count_links=count_links).collect()}
    assert [got[i].component_id for i in range(len(texts))] == low
    if count_links:
        assert [got[i].n_links for i in range(len(texts))] == degree


def test_sets_meet_groups_and_not_each_set_of_a_common_shingle(spark):
    entries = spark.range(400).selectExpr("7L as token", "id as set_id", "id % 4 as group", "id as root", "100L as size")
    assert [len(r.holders) for r in jaccard_join._holders(entries).collect()] == [4]
    assert jaccard_join._across(entries, 75).count() == 400 * 3


def test_lines_that_repeat_any_earlier_line_go(spark):
    lines = [line.upper() if i % 7 == 0 else line for i, line in enumerate(edited_copies(12, 20, 30, 4))] + ["one two", "one two three", "One  two"]
    sets = [shingles(line) for line in lines]
    kept = [line for i, line in enumerate(lines) if not any(linked(sets[i], s) for s in sets[:i])]
    rows = [(i, "\n".join(lines[3 * i : 3 * i + 3])) for i in range((len(lines) + 2) // 3)]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [line for r in got for line in r.text.split("\n") if line] == kept


def test_names_at_the_start_of_sentences_are_slots(spark):
    item = "Tom has 3 cats. Tom buys 2 cats. How many cats does he have now when none of them runs away again?"
    docs = [(1, item.replace("Tom", "Maria").replace("3", "5")), (2, "How many people have cats when they run away? None of them has many now.")]
    found = decontamination.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.new_values) for r in found.collect()] == [(1, 7, 2)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with nulls, repeated rows, an empty text and columns that the operators use themselves."""
    clean = [" ".join(random.Random(i).choices(["the", "cat", "sat", "on", "a", "mat", "with", "many", "other", "small", "friends"], k=60)) for i in range(6)]
    item = "Each of the 12 waggons holds 40 boxes so how many boxes does the whole train hold"
    rows = [*enumerate(clean), (6, clean[0]), (7, clean[1] + " end"), (7, clean[1] + " end"), (8, f"{clean[2][::-1]} {item}"), (9, None), (10, ""), (None, clean[3])]
    clash = ["score", "key", "doc_key", "draw", "place", "cut", "rest", "document"]
    docs = spark.createDataFrame([(i, t, "en", "a" if (i or 0) % 2 else None) for i, t in rows], "doc_id long, text string, lang string, source string")
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs.withColumns({c: F.concat(F.lit(c), F.coalesce("doc_id", F.lit(-1))) for c in clash}), folder


EXPECTED = {
    "language": {0, 1, 2, 3, 4, 5, 6, 7, None},
    "near duplicates": {0, 1, 2, 3, 4, 5, 8, 9, 10, None},
    "benchmarks": {0, 1, 2, 3, 4, 5, 6, 7, 9, 10, None},
    "mixing": {0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None},
    "shards": {0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None},
}
