"""The stages of the corpus pipeline on small tables made up for these tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from sellerlake.llm import mixing
from sellerlake.llm.common import stored
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string"


def test_slots_follow_the_training_order(spark):
    rows = [(i, " ".join(prose(i, 5 + i % 7)), "en", "abc"[i % 3]) for i in range(400)]
    docs = stored(spark.createDataFrame(rows, SCHEMA), "test-documents")
    positions = {r["doc_id"]: r["positions"] for r in mixing.curriculum(docs).collect()}
    mixed = stored(corpus_pipeline.mix_sources(spark, docs, ""), "test-mix")
    shards = defaultdict(list)
    for r in corpus_pipeline.shard(spark, mixed, "").orderBy("shard", "slot").collect():
        assert r["slot"] == len(shards[r["shard"]])
        shards[r["shard"]].append(r["doc_id"])
    assert sum(map(len, shards.values())) == sum(map(len, positions.values())) > 400
    for ids in shards.values():
        seen, at = Counter(), []
        for i in ids:
            at.append(positions[i][seen[i]])
            seen[i] += 1
        assert at == sorted(at)


def moves_of_texts(df, capsys) -> int:
    """How often the plan shuffles rows that hold whole documents."""
    capsys.readouterr()
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    return sum(bool(re.match(r"\(\d+\) Exchange\n", n) and re.search("text#|row#", n)) for n in nodes)


def test_stages_shuffle_texts_once_at_most(spark, folder, capsys):
    docs = stored(spark.createDataFrame([(i, " ".join(prose(i // 2, 40)), "en", "x") for i in range(40)], SCHEMA), "test-documents")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        assert moves_of_texts(corpus_pipeline.shard(spark, docs, folder), capsys) == 1
        unique = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
        assert moves_of_texts(unique, capsys) == 0 and unique.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with one benchmark item and documents without a language."""
    path = str(tmp_path_factory.mktemp("data"))
    spark.createDataFrame([(1, " ".join(prose(900, 12)))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, " ".join(prose(i, 20)), None, "a") for i in range(5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_keep_rows_without_an_id_and_do_not_multiply_repeated_ones(spark, folder):
    a, b, c, d, leak = (" ".join(prose(i, 40)) for i in (1, 2, 3, 4, 5))
    leak += " " + " ".join(prose(900, 12))
    rows = [(1, a, "en", "x")] * 3 + [(2, a, "en", "x"), (3, b, None, None), (4, leak, "en", "x"), (4, c, "en", "x")]
    rows += [(None, d, "en", "x")] * 2 + [(None, leak, None, None), (None, None, None, None), (5, None, "en", None)]
    docs = stored(spark.createDataFrame(rows, SCHEMA), "test-documents")
    same = lambda df: Counter(map(tuple, df.select(*docs.columns).collect()))

    unique = same(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    four = min(rows[5], rows[6])
    assert unique == Counter([rows[0], rows[4], four, *rows[7:]])
    clean = same(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder))
    assert clean == Counter(r for r in rows if r[1] != leak)

    ordered = stored(corpus_pipeline.mix_sources(spark, docs, folder), "test-mix")
    readings = mixing.curriculum(docs).select("positions").collect()
    mixed = same(ordered)
    assert sum(mixed.values()) == sum(len(r["positions"]) for r in readings)
    assert all(n <= 2 * rows.count(r) for r, n in mixed.items()) and mixed[rows[7]] >= 2
    assert same(corpus_pipeline.shard(spark, ordered, folder)) == mixed


def test_documents_stay_if_none_states_a_language(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(8, "1 2 3", None, "a"), (9, None, None, "a")], SCHEMA)
    kept = corpus_pipeline.identify_languages(spark, docs.unionByName(odd), folder)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
