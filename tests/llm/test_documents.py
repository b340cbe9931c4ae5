"""Operators on documents against brute-force versions, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tallyfold.llm import benchmark_leaks, language, line_rules, mixing, quality, repeated_passages, simhash, tokens
from tallyfold.session import work_dir

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega".split()


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [made_up(i % 9, 30 + i) for i in range(40)]
    texts += [texts[3], texts[3].upper(), texts[5] + " more", None, "", " \n\t ", "?!", "a" * 5000, "word", made_up(99, 20000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1.5) for i, t in enumerate(texts)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")


def test_simhash_groups(docs):
    rows = docs.select("doc_id", "text").collect()

    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [brute(r.text) for r in rows]
    label = [r.doc_id for r in rows]
    for _ in rows:
        label = [min(m for m, q in zip(label, prints, strict=True) if (p ^ q).bit_count() <= 2) for p in prints]
    for limit in (simhash.NODE_LIMIT, 0):  # with 0, no trie node is gathered
        links = simhash.linked_fingerprints(docs.sparkSession.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in set(prints)], "fingerprint long"), 2, limit)
        near = {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 2}
        assert {frozenset((r.src % 2**64, r.dst % 2**64)) for r in links.collect()} <= near
    got = simhash.near_duplicates(docs, words=3, max_bits=2).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter(zip([r.doc_id for r in rows], prints, label, strict=True))


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e = (made_up(100 + i, 60) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, e), (3, e), (None, e), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, a), (None, b), (7, c), (7, d), (3, e), (9, None)])


def test_dropping_near_duplicates_moves_texts_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five six seven eight")], "doc_id long, text string")
    capsys.readouterr()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        corpus_pipeline.keep_one_of_each_group(spark, docs, "").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    # Only the columns of documents are followed here; finding the groups moves fingerprints.
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "own#" in line]
    assert len(moved) == 2, plan  # the texts and the ids that stay


def test_repeated_passages(docs, monkeypatch):
    size = 40
    rows = docs.where("doc_id <> 49").select("doc_id", "text").collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[a : a + size] for t in texts for a in range(len(t) - size + 1))
    want = Counter()
    for row, text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for a in range(len(text) - size + 1):
            if seen[text[a : a + size]] > 1:
                gone[a : a + size] = b"\1" * size
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        want[row.doc_id, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    for runs in (1000, 2):
        monkeypatch.setattr(repeated_passages, "SHARD_RUNS", runs)
        got = repeated_passages.remove_repeats(docs.where("doc_id <> 49"), size).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept_bytes).hexdigest()) for r in got) == want


def test_line_rule_counts(docs):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        return len(words), sum(map(len, words)), len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})

    for r in line_rules.apply_line_rules(docs).collect():
        assert (r.n_words, r.word_chars, r.n_repeat_words) == brute(r.text)


def test_lines_that_fail_are_removed(spark):
    good = "\n".join(made_up(i, 20) + "." for i in range(5))
    menu = "\n".join("Home | News | About" for _ in range(40))
    df = spark.createDataFrame([(1, good + "\nHome | News | About"), (2, good + "\n" + menu), (3, "short.")], "doc_id long, text string")
    rows = {r.doc_id: r for r in line_rules.apply_line_rules(df).collect()}
    assert rows[1].kept and rows[1].clean_text == good
    assert not rows[2].kept and rows[2].n_dup_lines == 39
    assert rows[3].base_failed and not rows[3].kept


def test_mixture_keeps_within_a_block(docs):
    shares = {"a": 5, "b": 3, "c": 1, "d": 1}
    slots = mixing.cycle_schedule(shares)
    assert sorted(s for own in slots.values() for s in own) == list(range(10))
    for t in range(11):
        assert all(abs(sum(s < t for s in slots[k]) - n * t / 10) < 1 for k, n in shares.items())
    mixed = mixing.mix_sources(docs, block_bytes=500, cycle=20, bucket_rows=5)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in docs.collect())
    blocks = mixed.select("source", "block", "slot").distinct().collect()
    assert len({r.slot for r in blocks}) == len(blocks)
    with pytest.raises(ValueError, match="no weight"):
        mixing.mix_sources(docs, weights={"s0": 1.0})


def test_tokens_match_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    parts = [*"  \n\t'''strevldmaX1²½.,!éß 　\u0085中🙂\x1c", "<|endoftext|>", "'re", "'ll"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(5000)] + [None, ""]
    want = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False)) for t in texts[:20]]
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = tokens.count_tokens(texts, tokens.PieceTokens(path)).tolist()
    assert got == [len(e) for e in whole] and got[:20] == want


def test_languages_are_told_apart():
    rng = random.Random(2)
    sounds = {"xx": ["ka", "to", "mi"], "yy": ["zhu", "ör", "ble"]}
    rows = [(" ".join("".join(rng.choice(s) for _ in range(3)) for _ in range(30)), k) for k, s in sounds.items() for _ in range(60)]
    rng.shuffle(rows)
    model = language.train([t for t, _ in rows[:80]], [k for _, k in rows[:80]])
    names, scores = language.predict(model, [t for t, _ in rows[80:]] + [None, "", "123 !"])
    assert names == [k for _, k in rows[80:]] + ["und"] * 3
    assert ((scores >= 0) & (scores <= 1)).all()


def test_grades_rank_documents(spark):
    # Texts and ratings are made up; "vile" stands for harmful words.
    texts = [made_up(i, 60) + (" vile" * 2 if i % 3 == 0 else " $$$ ###" if i % 3 == 1 else "") for i in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)], "doc_id long, grade int")
    rows = [r for r in quality.grade_documents(df, ratings).collect() if r.doc_id >= 200]
    assert np.mean([r.kept == (r.doc_id % 3 == 2) for r in rows]) > 0.95


def test_benchmark_leaks(spark):
    item = "A farmer named Anna sells 12 crates of apples for 30 dollars each and then buys 12 new trees for her old garden"
    changed = item.replace("12", "45").replace("30", "71").replace("Anna", "Olga")
    mixed_up = item.replace("12 crates", "45 crates").replace("12 new", "46 new")
    texts = [made_up(1, 50) + ".\n" + t + ".\n" + made_up(2, 50) for t in (item, changed, mixed_up, "")] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in benchmark_leaks.benchmark_leaks(docs, bench, least_share=0.9, least_words=20).collect()}
    assert set(rows) == {0, 1} and not rows[0].exchanged and rows[1].exchanged
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, bench, least_share=0.9, least_words=20).collect()} == {2, 3, 4}


def test_one_contradicting_number_does_not_hide_a_leak(spark):
    item = "Each of the 12 boxes on the shelf holds some red balls and each of the 12 bags on the floor holds 30 green balls so how many balls are there in all"
    one_changed = item.replace("12 bags", "13 bags")
    made_equal = item.replace("12", "40").replace("30", "40")
    docs = spark.createDataFrame([(0, one_changed), (1, made_equal)], "doc_id long, text string")
    rows = {r.doc_id: r for r in benchmark_leaks.benchmark_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    n = len(item.split())
    assert {k: r.matched_words for k, r in rows.items()} == {0: n - 1, 1: n - 1}


def test_copies_of_short_items_and_of_items_full_of_slots_are_found(spark):
    items = ["What is 15% of 80?", "12 + 7 + 30 + 45 + 9 + 81 + 66 equals 250", "The Old Man And The Sea By Ernest Hemingway", "Name 3 rivers"]
    texts = [f"{made_up(i, 40)}. {item} {made_up(i + 9, 40)}" for i, item in enumerate(items[:3])] + ["What is 15% of 90? Name 4 rivers", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (9, ""), (10, "?!")], "item_id long, text string")
    got = benchmark_leaks.benchmark_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.item_share, r.exchanged) for r in got} == {(i, i, 1.0, False) for i in range(3)}
    assert benchmark_leaks.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_one_word_items_only_match_whole_texts(spark):
    docs = spark.createDataFrame([(0, "well yes of course"), (1, "Yes."), (2, "no")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "yes")], "item_id long, text string")
    assert [r.doc_id for r in benchmark_leaks.benchmark_leaks(docs, bench).collect()] == [1]


def test_only_long_passages_are_cut_if_asked(spark):
    long, short = made_up(70, 60), "x" * 300
    docs = spark.createDataFrame([(i, f"{made_up(i, 20)} {long} {made_up(i + 9, 20)} {short}{i}") for i in (1, 2)], "doc_id long, text string")
    for r in repeated_passages.remove_repeats(docs, length=250, least_words=50).collect():
        left = r.kept_bytes.decode()
        assert r.n_spans == 1 and short in left and long[10:-10] not in left
        assert made_up(r.doc_id, 20)[:-1] in left and made_up(r.doc_id + 9, 20)[1:] in left


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert simhash.near_duplicates(empty, 3, 2).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert language.identify_languages(empty).count() == 0
    assert line_rules.apply_line_rules(empty).count() == 0


def test_pipeline_cuts_passages_that_documents_share(spark):
    shared, refrain = made_up(70, 60), made_up(71, 60)
    texts = [f"{made_up(1, 20)} {shared} {made_up(2, 20)}", f"{made_up(3, 20)} {shared} {made_up(4, 20)}", f"{refrain} {made_up(5, 9)} {refrain}", None]
    docs = spark.createDataFrame([(i, t, len(t or ""), "own") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, row string")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(got) == 4 and got[3].text is None and got[2].text == texts[2] and {r.row for r in got.values()} == {"own"}
    assert all(shared[10:-10] not in got[i].text and 150 < got[i].n_chars == len(got[i].text) < 400 for i in (0, 1))


def test_shared_stretches_are_not_stored(spark):
    """Made-up texts: three share ten words, one only repeats itself."""
    shared = " ".join(f"w{i}" for i in range(10))
    texts = spark.createDataFrame([(1, f"a {shared}"), (2, f"{shared} b"), (3, shared), (4, "x y " * 20), (5, None)], "row long, text string")
    work = os.path.dirname(work_dir(spark, "any"))
    before = set(os.listdir(work)) if os.path.exists(work) else set()
    assert {r.row for r in repeated_passages.sharing_rows(texts, 10).collect()} == {1, 2, 3}
    assert before == (set(os.listdir(work)) if os.path.exists(work) else set())
