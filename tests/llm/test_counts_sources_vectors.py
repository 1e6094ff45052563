"""Token counts, source audits and vector codes against the library, SQL and brute force.

All texts are made up for the tests, control strings included.
"""

import hashlib
import math
import os
import random

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from rollwatch.llm import source_divergence, token_counts, vector_codes


def test_token_counts_equal_the_library(spark):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    pick = random.Random(1)
    letters = ["abcdeinorst ", "  \n\ta=-", "=+-*/(){};\r\n '\"", "日本語のがとはЖшдéàü ", "▁ b<s>/\0𝟘", "hello the and ing "]
    texts = [None, "", " ", "</s>", " " * 5000 + "x", "a" * 4000, "= " * 900, "the end " * 9000] + [
        "".join(pick.choices(pick.choice(letters), k=pick.choice([3, 20, 90, 900]))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)] + [(None, "ab", 0, 0)],
                                 "doc_id long, text string, n_bytes int, n_tokens int")
    rows = {r.doc_id: r for r in token_counts.token_counts(docs, token_counts.piece_scores(), limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text or ""))
        assert tuple(rows[i]) == (i, len((text or "").encode()), n, n > 100), text
    assert rows[None].n_bytes == 2
    assert token_counts.token_counts(docs.limit(0), token_counts.piece_scores()).count() == 0


def test_merging_respects_order_where_pieces_compete():
    """Longer pieces may rank above their parts, and pieces may share a rank."""
    pick = random.Random(2)
    for _ in range(60):
        pieces = {"a", "b"} | {"".join(pick.choices("ab", k=pick.randrange(2, 6))) for _ in range(9)}
        counter = token_counts.PieceCounter({p: float(pick.randrange(6)) for p in sorted(pieces)})
        joins = dict(zip(counter.keys.tolist(), zip(counter.ranks.tolist(), counter.made.tolist())))
        for _ in range(20):
            symbols = counter.symbol[[ord(pick.choice("ab")) for _ in range(30)]]
            own = symbols.tolist()
            while found := [(joins[key][0], i, joins[key][1]) for i, key in enumerate(
                    a * counter.size + b for a, b in zip(own, own[1:])) if key in joins]:
                _, i, made = min(found)
                own[i:i + 2] = [made]
            assert counter.merged(symbols.copy(), np.array([30])).tolist() == [len(own)]
            assert counter.queued(symbols.tolist()) == len(own)


def audit(docs, rows):
    tables = duckdb.connect()
    tables.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
    if rows:
        tables.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    expected = tables.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == sorted(expected)
    return expected


def test_source_audit_equals_all_pairs_of_all_terms(spark):
    """Sources without terms, null columns, one text in many copies, and a language without frequent terms."""
    pick = random.Random(3)
    words = ["Alpha", "été", "日本", "x", "don't", "b2b", "\x1c", "OK", "zebra", "ÄÖ"]
    rows = [(" ".join(pick.choices(words[:3 + i % 8], k=40)), pick.choice(["en", "de", None]), f"s{i % 7}") for i in range(200)]
    rows += [("same words here", "en", "copies")] * 300 + [(None, "en", "silent"), ("12 34", "en", None), ("rare", "xx", "a"), ("", "xx", "b")]
    schema = "text string, lang string, source string, term string, n int"
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], schema)
    found = audit(docs, rows)
    assert {r[2] for r in found} == {"pair", "term"} and ("xx", "a", "pair", "b", 0, 1) in found
    assert audit(docs.limit(0), []) == []


def test_source_audit_of_a_table(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{path}/documents.parquet").select("text", "lang", "source")
    audit(rows, [tuple(r) for r in rows.collect()])


def brute_codes(rows, parts, entries):
    """Codes, errors, label sums and codebook digest with every part compared with every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0], r[1]))
    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = whole[:entries].copy()
    nearest = lambda: ((whole[:, None] - books[None]) ** 2).sum(axis=-1).argmin(axis=1)
    for _ in range(2):
        codes = nearest()
        for part in range(parts):
            for entry in range(len(books)):
                members = whole[codes[:, part] == entry, part]
                if len(members):
                    books[entry, part] = members.sum(axis=0) // len(members)
    codes = nearest()
    error = ((whole - books[codes, np.arange(parts)]) ** 2).sum(axis=(1, 2)).tolist()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).reshape(-1).tolist())).encode()).hexdigest()
    return [(r[0], bytes(c).hex(), e, sum(x for s, x in zip(rows, error) if s[2] == r[2]), digest)
            for r, c, e in zip(rows, codes.astype(np.uint8).tolist(), error)]


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_vector_codes_equal_brute_force(spark, spread):
    """Narrow vectors are copies of each other for the most part, so whole subtrees are assigned."""
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=8) * spread).tolist(), int(draw.integers(3)) or None) for i in range(1500)]
    rows += [(3000, [0.5] * 8, 1), (3001, [0.5] * 8, 1), (None, [0.25] * 8, 2)]
    odd = [(-5, None, 1), (-4, [None] + [0.0] * 7, 1), (-3, [math.nan] * 8, 1), (-2, [math.inf] * 8, None), (4000, [0.1] * 7, 1), (4001, [], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd],
                                  "vec_id long, embedding array<double>, label int, code string, error int")
    found = vector_codes.vector_codes(table, parts=4, entries=16)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, brute_codes(rows, 4, 16)))
    assert vector_codes.vector_codes(table.limit(0)).count() == 0
    few = vector_codes.vector_codes(table.where("vec_id < 3"), parts=4, entries=16).collect()
    assert len(few) == 3 and {r.error for r in few} == {0}


def test_subtrees_are_assigned_as_a_whole():
    """Two far groups of points: their trees need no exact comparison."""
    points = np.concatenate([np.random.default_rng(1).integers(0, 40, (500, 2)) + far for far in (0, 9000)])
    trees = vector_codes.Trees.grown(points, 1)
    first, last, entry = trees.nearest(np.array([[[0, 0], [9000, 9000]]]))
    assert len(first) == 2 and (last - first).sum() == len(trees.points) and sorted(entry) == [0, 1]
    assert trees.weight.sum() == 1000
    for _, first, last, radius, child, last_child in trees.nodes:
        away = vector_codes.squares(trees.points[first:last], np.repeat(trees.points[first:first + 1], last - first, axis=0))
        assert away.max() == radius
        if last_child:
            assert (4 * trees.nodes[child:last_child, 3] <= radius).all()
