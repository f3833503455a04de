"""Token alignments against a token-by-token walk; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from postpulse.llm import token_alignment as T
from tests.llm.rows import collected, documents, invented_text

FILES = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [None, "", " ", "a", "naïve café – 東京 👩‍👩‍👧", "tabs\t\tand\n\nlines  ", "<|endoftext|> <s> <0x41>", "underline ▁ sign",
         "\x00\x7f", "same text", "same text", "x" * 5000, *(invented_text(k, 80) for k in range(20)), invented_text(7, 60_000)]


@pytest.fixture(scope="module")
def encoders():
    return (T.byte_level_encoder((FILES / "byte_bpe_50k.json").read_bytes()),
            T.piece_encoder((FILES / "piece_bpe_32k.model").read_bytes()))


def test_encoder_equals_the_library_of_its_file(encoders):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(str(FILES / "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert [x.tolist() for x in encoders[0].encode(texts)] == [
        plain.encode(" " + t, add_special_tokens=False).ids for t in texts]


def walked(a: list[int], b: list[int]) -> tuple[list[tuple[int, int]], list[int]]:
    """Overlapping pairs and shared ends of two lists of token ends."""
    links, shared, i, j = [], [], 0, 0
    while i < len(a) and j < len(b):
        links.append((i, j))
        end = min(a[i], b[j])
        shared += [end] if a[i] == b[j] else []
        i, j = i + (a[i] == end), j + (b[j] == end)
    return links, shared


def test_pieces_of_any_size_give_the_whole_merge():
    rng = random.Random(2)
    for _ in range(200):
        total = rng.randint(0, 40)
        a, b = (sorted({*rng.sample(range(1, total), rng.randint(0, total - 1)), total} if total else ()) for _ in "ab")
        found = T.aligned(np.array(a, np.int64), np.array(b, np.int64), rng.randint(1, 12))
        assert (list(zip(found.a.tolist(), found.b.tolist())), found.shared.tolist()) == walked(a, b)


def test_pieces_are_of_equal_work():
    a, b = np.arange(1, 100_001), np.array([50_000, 100_000])
    sizes = [(x.stop - x.start) + (y.stop - y.start) for x, y in T.merge_pieces(a, b, 1000)]
    assert sum(sizes) == 100_002 and max(sizes) <= 1001


def expected_rows(texts: list[str | None], encoders) -> list[dict]:
    rows, count = [], Counter()
    for text in texts:
        row = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "links": []}
        rows.append(row)
        if not text:
            continue
        ids = [e.encode([text])[0].tolist() for e in encoders]
        tokens = [[e.tokens[k] for k in side] for e, side in zip(encoders, ids)]
        if any(b"".join(side) != f" {text}".encode() for side in tokens):
            continue
        ends = [list(accumulate(map(len, side))) for side in tokens]
        links, shared = walked(*ends)
        row["links"] = [(ids[0][i], ids[1][j]) for i, j in links]
        groups = [[[str(k) for k, end in zip(side, of) if start < end <= stop] for side, of in zip(ids, ends)]
                  for start, stop in zip([0, *shared], shared)] if len(text) < 2000 else None
        row |= {"n_a": len(ids[0]), "n_b": len(ids[1]), "n_groups": len(shared), "n_links": len(links),
                "groups": groups and ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups)}
        count.update(set(row["links"]))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for row in rows:
        row["count_sum"] = sum(count[x] for x in row["links"])
        row["n_best"] = sum(count[x] == best[x[0]] for x in row.pop("links"))
    return rows


@pytest.mark.parametrize("slice_bytes", [100, 2_000_000])
def test_documents_equal_a_walk_over_their_tokens(spark, encoders, slice_bytes):
    docs = documents(spark, list(enumerate(TEXTS))).repartition(3)
    found = T.token_alignments(docs, "doc_id", "text", (FILES / "byte_bpe_50k.json").read_bytes(),
                               (FILES / "piece_bpe_32k.model").read_bytes(), slice_bytes=slice_bytes)
    rows = {r.pop("doc_id"): r for r in collected(found)}
    assert len(rows) == len(TEXTS)
    for k, expected in enumerate(expected_rows(TEXTS, encoders)):
        if expected["groups"] is None:
            expected["groups"] = rows[k]["groups"]
        assert rows[k] == expected


def test_repeated_and_null_ids_keep_their_rows(spark):
    docs = documents(spark, [(1, "one text"), (1, "other"), (None, "one text"), (None, None)])
    read = lambda name: (FILES / name).read_bytes()
    found = T.token_alignments(docs, "doc_id", "text", read("byte_bpe_50k.json"), read("piece_bpe_32k.model"))
    assert sorted((str(r["doc_id"]), r["n_groups"]) for r in collected(found)) == [("1", 1), ("1", 2), ("None", 0), ("None", 2)]
    assert collected(T.token_alignments(docs.limit(0), "doc_id", "text", read("byte_bpe_50k.json"),
                                        read("piece_bpe_32k.model"))) == []
