"""Token alignment against a plain loop over both tokenizers' tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tallyfold.llm.token_alignment import align_tokenizers, byte_level_alphabet, piece_bytes

# Made up for the test: pieces of text that tokenizers treat in special ways.
PARTS = [" ", "\n", "\t", "  ", " \n", "the ", "ing", "a" * 30, "<|endoftext|>", "<s>", "<0x0A>", "é", "漢字", "🙂", "12", "'s", "\x00", "\x85", "\xa0", "."]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_groups(texts: list, files: tuple[str, str]) -> list:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, alphabet = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_level_alphabet()
    a.encode_special_tokens = True
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw = ([bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]], [piece_bytes(b.id_to_piece(i)) for i in ids[1]])
        groups, sizes = [], [0, 0]
        if all(b"".join(r) == whole for r in raw):
            left, right = [], []
            i = j = 0
            while i < len(ids[0]) or j < len(ids[1]):
                if sizes[0] <= sizes[1] and i < len(ids[0]):
                    left.append(ids[0][i])
                    sizes[0] += len(raw[0][i])
                    i += 1
                else:
                    right.append(ids[1][j])
                    sizes[1] += len(raw[1][j])
                    j += 1
                if sizes[0] == sizes[1]:
                    groups.append((left, right))
                    left, right = [], []
        out.append(groups)
    return out


def test_alignment_equals_a_plain_loop(spark, files):
    rng = random.Random(5)
    texts = [None, "", " ", "word ", "▁ is altered", "ab" * 3000] + ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(300)]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: r for r in align_tokenizers(docs, *files, frequent_limit=50).collect()}

    groups = plain_groups(texts, files)
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for i, (g, found) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert got[i].row == "own"
        assert (got[i].n_a, got[i].n_b, got[i].n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g)), texts[i]
        assert got[i].n_links == sum(found.values())
        assert got[i].n_best == sum(n for pair, n in found.items() if counts[pair] == most[pair[0]])
        assert got[i].count_sum == sum(n * counts[pair] for pair, n in found.items())
        assert got[i].groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if g else "")


def test_no_documents(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
