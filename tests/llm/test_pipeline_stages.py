"""All stages from raw documents to shards, on made-up documents with columns of their own."""

import random

import pytest

import corpus_pipeline

OWN = ("target", "copies", "_key", "_n", "_each", "_rank", "row", "size", "document")


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Made-up documents: most are clean, some are junk, near copies or hold the benchmark's passage."""
    rng = random.Random(9)
    common = "the of and to in a is that for it was on are as with they at be this from".split()
    word = lambda: rng.choice(common) if rng.random() < 0.45 else "".join(rng.choice("aeiourstlnm") for _ in range(6))
    prose = lambda n: [word() for _ in range(n)]
    item = prose(40)
    texts = [" ".join(prose(120)) for _ in range(60)]
    texts += [texts[0] + " more", texts[1]]
    texts += [" ".join(prose(50) + item + prose(50)), "#$%& " * 40, None, ""]
    rows = [(k, text, "en", rng.choice("abb"), *[f"{name} {k}" for name in OWN]) for k, text in enumerate(texts)]
    schema = ", ".join(f"{c} string" for c in ("text", "lang", "source", *OWN))
    spark.createDataFrame(rows, f"doc_id bigint, {schema}").repartition(3).write.parquet(f"{scratch}/corpus/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(f"{scratch}/corpus/benchmark.parquet")
    return f"{scratch}/corpus"


def test_own_columns_survive_all_stages(spark, folder):
    documents = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert result.columns == [*documents[0].asDict(), "shard", "slot"]
    for r in rows:
        assert r[: len(documents[0])] == tuple(documents[r.doc_id])
    kept = {r.doc_id for r in rows}
    assert not kept & {60, 61, 62, 63, 64, 65} and len(kept) > 30
    assert sorted((r.shard, r.slot) for r in rows) == sorted({(r.shard, r.slot) for r in rows})
