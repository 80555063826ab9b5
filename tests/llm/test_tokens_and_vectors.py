"""The BPE transducer against merging by rank, and vector operators against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rewardlens.llm.byte_pairs import SPLIT_PATTERN, Transducer, encode_documents, read_ranks
from rewardlens.llm.vector_neighbours import CODE_BITS, RECALL, link_vectors, table_layout
from rewardlens.llm.vector_search import search_top

RANKS_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
RANKS = read_ranks(RANKS_PATH)
CODER = Transducer(RANKS)
PLAIN = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
VECTORS = "vec_id long, embedding array<float>, count int"


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aaeinorsth  'éß漢🙂\n12!"), max_size=60) | st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=30))
def test_tokens_equal_merging_by_rank(text):
    ids = CODER.encode(text)
    assert ids.tolist() == PLAIN.encode_ordinary(text)
    assert "".join(CODER.decode(ids, chunk=2)) == text


def test_encoding_of_odd_rows(spark):
    rows = [(1, "ab" * 40_000, 1), (2, None, 1), (3, "", 1), (None, "<|endoftext|>", 1), (1, "x", 1)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, token_ids int"), RANKS_PATH, decoded=True).collect()
    assert [(row.doc_id, row.decoded) for row in found] == [(doc_id, text or "") for doc_id, text, _ in rows]
    assert all(row.token_ids == PLAIN.encode_ordinary(text or "") for row, (_, text, _) in zip(found, rows))


def made_up_vectors() -> list[tuple]:
    """Random directions, pairs at chosen angles, exact copies, and rows that take no part."""
    random = np.random.default_rng(4)
    rows = [random.normal(size=32) for _ in range(600)]
    for n in range(300):
        away = random.normal(size=32)
        away -= away @ rows[n] / (rows[n] @ rows[n]) * rows[n]
        cosine = random.uniform(0.87, 0.999)
        unit = rows[n] / np.linalg.norm(rows[n])
        rows.append(unit * cosine + away / np.linalg.norm(away) * math.sqrt(1 - cosine ** 2))
    rows += [rows[0]] * 5
    lists = [(n, row.astype(np.float32).tolist(), 0) for n, row in enumerate(rows)]
    return lists + [(2000, None, 0), (2001, [0.0] * 32, 0), (2002, [math.nan] * 32, 0), (2003, [None] * 32, 0), (2004, [], 0), (2005, [1.0], 0)]


def test_vector_links(spark):
    rows = made_up_vectors()
    found = {row.vec_id: row for row in link_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    x = np.array([row for n, row, _ in rows if n < 2000])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    got = np.array([found[n].n_links for n in range(len(x))])
    assert (got <= linked.sum(1)).all() and got.sum() >= 0.9 * linked.sum()
    assert all(found[n].n_links == 0 and found[n].component_id == n and found[n].kept for n in range(2000, 2006))
    assert found[len(x) - 1].component_id == found[0].component_id == 0
    assert link_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_top_scores_are_exact(spark):
    rows = [row for row in made_up_vectors() if row[0] != 2005]
    found = search_top(spark.createDataFrame(rows, VECTORS), "vec_id % 50 = 0", k=7).collect()
    usable = [(n, row) for n, row, _ in rows if row is not None and None not in row and np.isfinite(row).all()]
    x = np.array([np.floor(np.array(row or [0.0] * 32) * 1024) for _, row in usable], np.int64)
    ids = np.array([n for n, _ in usable])
    wanted = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        wanted += [(ids[q], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert search_top(spark.createDataFrame([], VECTORS), "true").collect() == []


def test_top_scores_of_large_components(spark):
    """Made-up vectors whose scaled components need more than 32 bits, and some whose scores pass 64."""
    rows = [(0, [3e6, 1.0], 0), (1, [1.0, 2.0], 0), (2, [3e6, -1.0], 0), (3, [-2.0, 0.5], 0), (4, [1e30, 0.0], 0), (5, [-1e30, 0.0], 0)]
    found = search_top(spark.createDataFrame(rows, VECTORS), "vec_id = 0", k=5).collect()
    large = 3_000_000 * 1024
    assert sorted(map(tuple, found)) == [
        (0, 1, 2, 2 ** 63 - 1), (0, 2, 4, 2 ** 63 - 1), (0, 3, 1, large * 1024 + 1024 * 2048),
        (0, 4, 3, -2048 * large + 1024 * 512), (0, 5, 5, -2 ** 63)]


@pytest.mark.parametrize("rows", [1_000, 8_000_000, 120_000_000, 1_000_000_000])
def test_tables_reach_the_recall_at_every_size(rows):
    tables = table_layout(rows, 0.9)
    flip, width = math.acos(0.9) / math.pi, len(tables[0])
    missed = sum(math.comb(CODE_BITS, k) * flip ** k * (1 - flip) ** (CODE_BITS - k)
                 * (1 - math.comb(CODE_BITS - k, width) / math.comb(CODE_BITS, width)) ** len(tables) for k in range(CODE_BITS + 1))
    assert 1 - missed >= RECALL and len(tables) < 400
