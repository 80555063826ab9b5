"""Collocations, token counts at prefixes and token alignment, each against a plain version."""

from __future__ import annotations

import hashlib
import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from rewardlens.llm import collocations, token_alignment, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS_PATH = os.path.join(FOLDER, "word_bpe_49k.json")
BYTES_PATH, PIECES_PATH = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made-up snippets in which letter case, composed letters, white space and special strings matter.
SNIPPETS = ["'re", "'ve", "'", "Don't", "ΑΣ ", "İx", "é", "é", "<|endoftext|>", "<|endo", " ", "  ", "\n", "\t", "\r", "▁", "漢字", "🙂",
            "12", "hello", "...", "!'s", "\x1c", "\x85", "ſ", "K", "</w>", "\x00", "<s>", "<unk>", "<0x0A>", " \n ", "a" * 300]


def made_up_texts(count: int) -> list[str]:
    dice = random.Random(5)
    return ["".join(dice.choices(SNIPPETS, k=dice.randint(0, 8))) for _ in range(count)]


def plain_collocations(rows: list[tuple], least: int, limit: int) -> list[tuple]:
    """All phrases counted one by one."""
    found, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        counts = found.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            counts.update(tuple(run[i:i + size]) for size in range(1, 5) for i in range(len(run) - size + 1))
    out = []
    for lang, counts in found.items():
        several = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in several.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if 100 * a >= 80 * several[p[i:i + size]]}
        ranked = []
        for phrase, a in several.items():
            if phrase not in inside:
                score, k = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(out)


def test_collocations_equal_counting_every_phrase(spark):
    dice = random.Random(3)
    letters = ["New", "york", "the", "of", "été", "x y", "a", "b"]
    rows = [(dice.choice(["en", "fr", None]), "".join(dice.choice(letters) + dice.choice([" ", " ", "  ", "\t", ", ", ".\n"])
                                                      for _ in range(dice.randint(0, 60)))) for _ in range(200)]
    rows += [("en", "New York city hall"), ("en", None), ("en", ""), (None, " . "), ("de", "ab " * 20_000)] + [("en", "same row here")] * 40
    frame = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int")
    for least, limit in ((30, 2000), (2, 25)):
        assert sorted(map(tuple, collocations.mine_collocations(frame, least, limit).collect())) == plain_collocations(rows, least, limit)
    assert collocations.mine_collocations(frame.limit(0)).collect() == []


def test_phrases_across_shards(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 50)
    batch = spark.createDataFrame([("en", "one two three four five")] * 40, "lang string, text string").toArrow().to_batches()
    shards = list(collocations._shards(batch))
    united = Counter()
    for shard in shards:
        for paths in collocations.CountAutomaton(shard, lambda hashes: np.ones(len(hashes), bool)).paths():
            for row in paths.to_pylist():
                united[row["phrase"]] += row["n"]
    assert len(shards) > 1 or len(batch) == 1
    assert united["one two three four"] == united["five"] == 40 and united[""] == 200 and "five one" not in united


def test_rare_phrases_of_frequent_pairs_have_no_paths(spark):
    texts = spark.createDataFrame([("en", "one two")] * 3 + [("en", "two three")] * 3 + [("en", "one two three")] +
                                  [("en", "four five six seven")] * 3, "lang string, text string")
    marked = collocations._marks(collocations.frequent_bitmap(texts, 3))
    found = {row["phrase"] for shard in collocations._shards(texts.toArrow().to_batches())
             for paths in collocations.CountAutomaton(shard, marked).paths() for row in paths.to_pylist()}
    assert {"one two", "two three", "four five six seven"} <= found and "one two three" not in found


def test_token_counts_at_every_prefix():
    counter = token_counts.PrefixCounter(open(WORDS_PATH, encoding="utf-8").read())
    library = tokenizers.Tokenizer.from_file(WORDS_PATH)
    for text in made_up_texts(400):
        composed = unicodedata.normalize("NFC", text)[:60]
        wanted = [len(library.encode(composed[:n + 1], add_special_tokens=False).ids) for n in range(len(composed))]
        assert counter.prefixes(composed).tolist() == wanted
        assert counter.total(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_budget_questions_from_stored_counts(spark):
    text = "The quick brown foxes, unbelievably, re-examined 1234 thermodynamical things. " * 3
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, "x")], "doc_id long, text string")
    stored = token_counts.prefix_token_counts(rows, WORDS_PATH)
    found = stored.select("doc_id", "tokens", token_counts.longest_within("tokens", 12).alias("fits"),
                          token_counts.tokens_at("tokens", 30).alias("cut")).collect()
    library = tokenizers.Tokenizer.from_file(WORDS_PATH)
    sizes = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
    assert found[0].fits == max(n for n, size in enumerate(sizes) if size <= 12) and found[0].cut == sizes[30]
    assert [(row.tokens, row.fits, row.cut) for row in found[1:]] == [([], 0, 0), ([], 0, 0), ([1], 1, 1)]


def plain_alignment(text: str | None, a: tokenizers.Tokenizer, b: sentencepiece.SentencePieceProcessor, names: token_alignment.Aligner):
    """Groups by walking over both token lists, and the number of links of each id pair."""
    if not text:
        return None
    sides = [(a.encode(" " + text, add_special_tokens=False).ids, names.a_bytes), (b.encode(text), names.b_bytes)]
    if any(b"".join(spelled[i] for i in ids) != (" " + text).encode() for ids, spelled in sides):
        return None
    ends = [np.cumsum([len(spelled[i]) for i in ids]).tolist() for ids, spelled in sides]
    groups, links, places = [], Counter(), [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        group = []
        for side, (ids, _) in enumerate(sides):
            end = ends[side].index(cut) + 1
            group.append(ids[places[side]:end])
            places[side] = end
        groups.append("|".join(",".join(map(str, ids)) for ids in group))
        links.update((i, j) for i in group[0] for j in group[1])
    return len(sides[0][0]), len(sides[1][0]), ";".join(groups), links


def test_alignment_equals_walking_over_both_lists(spark, tmp_path):
    texts = [*made_up_texts(300), None, "", "a" * 30_000 + "漢" * 3_000, "same text", "same text"]
    frame = spark.createDataFrame([(n % 290, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, groups string")
    frame.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.document_alignments(spark, str(tmp_path)).collect()
    a, b = tokenizers.Tokenizer.from_file(BYTES_PATH), sentencepiece.SentencePieceProcessor(model_file=PIECES_PATH)
    a.encode_special_tokens = True
    names = token_alignment.Aligner(open(BYTES_PATH, encoding="utf-8").read(), open(PIECES_PATH, "rb").read())
    plain = [plain_alignment(text, a, b, names) for text in texts]
    held = Counter(pair for one in plain if one for pair in one[3])
    best = {}
    for (i, _), n in held.items():
        best[i] = max(n, best.get(i, 0))
    wanted = []
    for n, one in enumerate(plain):
        if one is None:
            wanted.append((n % 290, 0, 0, 0, 0, 0, 0, ""))
            continue
        links = one[3]
        wanted.append((n % 290, one[0], one[1], one[2].count(";") + 1, sum(links.values()),
                       sum(times for pair, times in links.items() if held[pair] == best[pair[0]]),
                       sum(times * held[pair] for pair, times in links.items()), hashlib.sha256(one[2].encode()).hexdigest()))
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert sum(one is None for one in plain) > 2


@pytest.mark.parametrize("columns", ["doc_id", "text"])
def test_empty_tables(spark, columns):
    empty = spark.createDataFrame([], "doc_id long, text string, tokens string").where(F.col(columns).isNotNull())
    assert token_counts.count_tokens(empty, WORDS_PATH).collect() == []
    assert token_alignment.with_link_counts(token_alignment.align_documents(empty, BYTES_PATH, PIECES_PATH), 32_000).collect() == []
