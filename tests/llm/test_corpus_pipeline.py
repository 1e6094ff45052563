"""The corpus pipeline, stage by stage, on rows made up for the test."""

import random

import corpus_pipeline

CLASHING = ("known", "kept_id", "found_id", "digest", "row", "repeat", "id", "a", "w")  # names that stages use inside
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)
WORDS = "alpha bravo carol delta eagle frost gamma hotel india joker karma lemon".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(99)) for _ in range(n))


def test_every_stage_keeps_clean_rows_and_all_columns(spark, data_root):
    path = f"{data_root}/sf0.001"
    item = max((r.text or "" for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()), key=len)
    texts = {1: None, 2: "", 3: "12 - 34", 4: prose(1, 80), 5: prose(1, 80), 6: prose(2, 90), 7: prose(2, 90) + " more", 8: prose(3, 20_000),
             9: f"{prose(4, 50)} {item} {prose(5, 50)}", 10: "short", 11: prose(6, 30), None: prose(7, 30)}
    rows = [(i, t, "en" if i != 4 else None, "s", 0, *range(len(CLASHING))) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[-2:], SCHEMA)  # two rows come twice
    left = set(texts)
    for (name, stage), gone in zip(corpus_pipeline.STAGES, ({1, 2, 3}, {4}, {7}, {9})):
        docs = corpus_pipeline.stored(stage(spark, docs, path), name)
        left -= gone
        assert docs.columns == [f.split(" ")[0] for f in SCHEMA.split(", ")]
        assert {r.doc_id for r in docs.collect()} == left, name
    assert docs.count() == len(left)
    encoded = {r.doc_id: r for r in corpus_pipeline.tokens(spark, docs, path).collect()}
    assert set(encoded) == left and all(r.n_tokens == len(r.ids) > 0 for r in encoded.values())


def test_an_empty_table_passes_every_stage(spark, data_root):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, f"{data_root}/sf0.001"), name)
    assert docs.count() == 0
