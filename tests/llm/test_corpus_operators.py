"""Corpus operators against brute force on small texts that are made up for the tests."""

import random
import re
import tracemalloc
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from starmart.llm import bpe, decontamination, line_dedup, line_quality, near_dedup
from starmart.llm import ngram_trie, passage_dedup, repetition, sharding, toxicity

ODD = [None, "", " \n\t ", "one", "é ñ 日本", "same words here", "same words here"]


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def made_up(rng, n, letters="abcdefgh"):
    return " ".join(rng.choice(letters) + rng.choice(letters) for _ in range(n))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("report", [
    line_dedup.line_dedup_report, repetition.repetition_report, passage_dedup.drop_repeated_passages,
    near_dedup.near_duplicates, ngram_trie.language_scores, sharding.shard_by_bytes])
def test_odd_and_empty_tables(documents, report):
    odd = documents([*ODD, "x"], [*range(len(ODD)), None])
    assert report(odd).count() == len(ODD) + 1
    assert report(odd.where("false")).count() == 0


def test_repetition_counts(documents):
    rng = random.Random(1)
    texts = [made_up(rng, rng.randint(0, 50), "abc"[:rng.randint(1, 3)]) for _ in range(30)]
    got = by_id(repetition.repetition_report(documents(texts)))
    for i, text in enumerate(texts):
        w = words(text)
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        hit = {j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(hit))
    unique = " ".join(f"w{i}" for i in range(60))
    run = " ".join(f"r{i}" for i in range(15))
    got = by_id(repetition.repetition_report(documents([unique, f"{run} {unique} {run}"])))
    assert got[0]["kept"] and not got[1]["kept"] and got[1]["longest_repeat"] == 15


def test_shared_lines_go_and_whole_copies_stay(documents):
    texts = [f"own line number {i} says something long\nSubscribe now" for i in range(12)]
    texts += ["Subscribe now"]
    docs = documents(texts, sources=[f"site{i % 12}" for i in range(13)])
    got = by_id(line_dedup.line_dedup_report(docs, min_sites=12))
    assert all(got[i]["text"] == texts[i].split("\n")[0] and got[i]["n_removed"] == 1
               for i in range(12))
    assert got[12]["text"] == "Subscribe now"
    assert sum(r["n_removed"] for r in line_dedup.line_dedup_report(docs, min_sites=13).collect()) == 0


def test_short_pages_lose_shared_lines_and_near_copies_keep_their_content(documents):
    head, foot = "Home | News | About this site", "All rights reserved by the owner"
    body = "\n".join(f"Sentence {k} of a page that many sites copied" for k in range(5))
    pages = [f"Page {i} has a text of its own, " + "and more " * 10 + str(i) for i in range(12)]
    own = [*pages, "Short", *(f"{body}\nEdited by {i}" for i in range(12)), *[body] * 12]
    sites = [f"site{i}" for i in [*range(12), 0, *range(12), *range(12)]]
    docs = documents([f"{head}\n{text}\n{foot}" for text in own], sources=sites)
    got = by_id(line_dedup.line_dedup_report(docs))
    assert [got[i]["text"] for i in range(len(own))] == own
    assert all(r["n_removed"] == 2 for r in got.values())


def test_short_pages_that_are_mostly_boilerplate_lose_it(documents):
    texts = [f"Home News About us\nText {i} of its own\nAll rights reserved" for i in range(40)]
    texts += [f"Home News About us\nLong page {i} " + "with more to read " * 20 for i in range(9)]
    docs = documents(texts, sources=[f"site{i}" for i in range(49)]).withColumnRenamed("n_words", "_size")
    rows = line_dedup.drop_shared_lines(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [t.split("\n")[1] for t in texts] and rows[0]["_size"] == 7


def test_shared_lines_equal_a_plain_count(documents):
    rng = random.Random(12)
    pool = [f"line {i} " + "x" * rng.randint(0, 60) for i in range(30)]
    texts = ["\n".join([*rng.sample(pool, rng.randint(0, 4)), f"own text {i} " + "y" * rng.randint(9, 90)])
             for i in range(150)]
    sites = [f"s{rng.randrange(14)}" for _ in texts]
    where = {line: set() for line in pool}
    for text, site in zip(texts, sites, strict=True):
        for line in text.split("\n")[:-1]:
            where[line].add(site)
    shared = {line for line, found in where.items() if len(found) >= 10}
    got = by_id(line_dedup.line_dedup_report(documents(texts, sources=sites), copied=1.0))
    assert 0 < len(shared) < 30
    assert [got[i]["text"] for i in range(len(texts))] == [
        "\n".join(x for x in t.split("\n") if x not in shared) for t in texts]


def test_repeated_passages(documents):
    rng = random.Random(2)
    shared = made_up(rng, 40)
    texts = [f"{made_up(rng, k)} {shared} {made_up(rng, 60)}" for k in (3, 20, 41)]
    texts += [made_up(rng, 34), made_up(rng, 80), "z " * 50, None]
    texts.append(texts[3])
    seen = Counter(tuple(w[k:k + 35]) for t in texts for w in [words(t)] for k in range(len(w) - 34))
    got = by_id(passage_dedup.drop_repeated_passages(documents(texts)))
    for i, text in enumerate(texts):
        w = words(text)
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert got[i]["text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert got[i]["n_removed"] == len(gone)


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        base = made_up(rng, 60).split()
        for changes in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = by_id(near_dedup.near_duplicates(documents(texts)))
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    kept = {r["doc_id"] for r in near_dedup.drop_near_duplicates(documents(texts)).collect()}
    assert kept == set(group)


def test_benchmark_passages(spark, documents, monkeypatch):
    item = "What is 7 times the number of hills that two small birds saw today?"
    bench = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (None, "zz qq")],
                                  "item_id long, text string")
    texts = [f"Before. {item.upper()} After.", "a Short, one!", "nothing here", None, "zz qq"]
    for part_bytes in (decontamination.PART_BYTES, 20):  # in one pass and in several
        monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
        got = by_id(decontamination.contamination_report(documents(texts), bench))
        assert [got[i]["n_hit"] for i in range(5)] == [14, 2, 0, 0, 2]
        assert [got[i]["n_items"] for i in range(5)] == [1, 1, 0, 0, 0]
        left = by_id(decontamination.remove_benchmark_passages(documents(texts), bench))
        assert left[0]["text"] == "Before. ? After." and left[2]["text"] == "nothing here"
        assert left[3]["text"] is None and left[0]["kept"] == "x"


def test_bpe_equals_the_tokenizers_library(documents, tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    texts = [*ODD, "It's 42 <|endoftext|> ΣΑΣ x don't", "a" * 300, "😀 naïve\x1cfoo"]
    got = by_id(bpe.encode_documents(documents(texts), tokenizer))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_bpe_needs_little_memory_for_many_new_words(tokenizer):
    merger = bpe.codec_of(tokenizer).merger
    words = [f"{i:08}".translate(str.maketrans("0123456789", "abcdefghij")).encode()
             for i in range(100_000)]
    tracemalloc.start()
    found = merger.merge(words)
    left, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(found) == len(words) and most - left < 25e6


def test_bpe_ids_stay_the_same_when_pieces_are_forgotten(tokenizer):
    codec = bpe.codec_of(tokenizer)
    known = bpe.Pieces(codec, most=4)
    for text in (b"a bc def", b"bc ghi jk", b"a def l", b"mn bc a", b"a bc def"):
        known.learn(set(text.split()))
        assert known.encode(text.split()).tolist() == codec.encode(text.decode())
        assert len(known.ids) + len(known.older) <= 4 + 3


def test_language_scores(documents):
    rng = random.Random(4)
    texts = [made_up(rng, 30) for _ in range(40)]
    got = by_id(ngram_trie.language_scores(documents(texts)))
    known = Counter(w for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2
                    for w in [*words(t), None])
    total = sum(known.values())
    for i, t in enumerate(texts):
        base = sum(np.log10((known[w] + 1) / (total + len(known) + 1)) for w in [*words(t), None])
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["train_tokens"] == total
        assert got[i]["n_known"] == sum(known[w] > 0 for w in [*words(t), None])


def test_language_scores_use_two_words_of_context(documents):
    rng = random.Random(7)
    texts = [made_up(rng, rng.randint(0, 30), "abc") for _ in range(60)]
    got = by_id(ngram_trie.language_scores(documents(texts)))
    grams = [Counter(), Counter(), Counter()]
    for i, t in enumerate(texts):
        w = [None, *words(t), None]
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for n in range(3):
                grams[n].update(tuple(w[k - n:k + 1]) for k in range(max(1, n), len(w)))
    total = sum(grams[0].values())
    unseen = [max(1, sum(c == 1 for c in g.values())) / total for g in grams]

    steps = [*range(17), *(int(np.ceil(16 * 2 ** (k / 8))) for k in range(1, 99))]

    def quantised(count):
        return max(s for s in steps if s <= count)

    def at_most(count):
        return min(s for s in steps if s > count) - 1

    for i, t in enumerate(texts):
        w, score = [None, *words(t), None], 0
        for k in range(1, len(w)):
            p = (grams[0][w[k],] + 1) / (total + len(grams[0]) + 1)
            if before := grams[0][w[k - 1],]:
                p = (1 - unseen[1]) * quantised(grams[1][w[k - 1], w[k]]) / before + unseen[1] * p
            if k > 1 and (before := at_most(grams[1][w[k - 2], w[k - 1]])):
                p = (1 - unseen[2]) * quantised(grams[2][tuple(w[k - 2:k + 1])]) / before + unseen[2] * p
            score += np.log10(p)
        assert got[i]["score"] == pytest.approx(score)


def test_shares_of_a_context_never_exceed_one():
    rng = np.random.default_rng(11)
    for _ in range(500):
        after = rng.integers(1, rng.choice([3, 30, 3000]), rng.integers(1, 40))
        shares = ngram_trie.frequency(ngram_trie.quantise(after))
        assert shares.sum() <= ngram_trie.most_frequent(ngram_trie.quantise(after.sum()))


def test_elias_fano_finds_successors():
    rng = np.random.default_rng(5)
    for top in (1, 50, 2 ** 40):
        values = np.unique(rng.integers(0, top, 200).astype(np.uint64))
        queries = np.concatenate([values, rng.integers(0, top + 5, 300).astype(np.uint64)])
        at, equal = ngram_trie.EliasFano(values).successor(queries)
        assert (at == np.searchsorted(values, queries)).all()
        assert (equal == np.isin(queries, values)).all()


def test_shards_are_contiguous_and_even(documents):
    texts = ["x" * (i * 7 % 50) for i in range(200)]
    rows = sorted(sharding.shard_by_bytes(documents(texts), 4).collect(), key=lambda r: r["doc_id"])
    shards = [r["shard"] for r in rows]
    assert shards == sorted(shards) and set(shards) == set(range(4))
    size = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(size) - min(size) <= 100
    for s in range(4):
        assert [r["slot"] for r in rows if r["shard"] == s] == list(range(shards.count(s)))


def test_term_automaton_and_quotation():
    # The terms are mild words that are made up to stand for abuse.
    automaton = toxicity.TermAutomaton(["grumbler", "oaf", "snark*"])
    found = automaton.match(["grumbler", "grumblr", "grumbller", "grimbler", "oaf", "oat", "snarkiest",
                             "grum", ""])
    assert found.tolist() == [2, 1, 1, 1, 2, 0, 2, 0, 0]
    plain, quoted = toxicity.features([b"you grumbler you", b'they said "you grumbler" once'], automaton)
    assert plain[1] > 0 and plain[3] == 0 and quoted[1] == 0 and quoted[3] > 0


def test_classifiers_on_held_out_documents(spark, documents):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(300):
        bad, rude = rng.random() < 0.3, rng.random() < 0.3
        lines = [made_up(rng, 12).capitalize() + "." for _ in range(4)]
        if bad:
            lines = [line.upper().replace(" ", "$$ ") for line in lines]
        if rude:
            lines[1] = lines[1].replace(" ", " grumbler ", 2)
        texts.append("\n".join(lines))
        labels.append((i, int(not bad), int(rude)))
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = documents([*texts, None])
    for scores, truth in ((line_quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        rows = scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
        assert rows and np.mean([r["predicted"] == r[truth] for r in rows]) > 0.95
        assert scores(docs, labels.where("false")).count() == 301


def test_quality_is_learned_from_late_lines(spark, documents):
    rng = random.Random(8)
    texts = []
    for i in range(60):
        lines = [made_up(rng, 8) for _ in range(140)]
        texts.append("\n".join(lines[:70] + [x if i % 2 else x.replace(" ", "$$ ") for x in lines[70:]]))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    rows = line_quality.quality_scores(documents(texts), labels).where("held_out").collect()
    good, bad = ([r["score"] for r in rows if r["doc_id"] % 2 == k] for k in (1, 0))
    assert min(good) > max(bad) + 0.2


def test_every_marking_term_is_learned(spark):
    # The terms are random letters that are made up to stand for abuse.
    rng = random.Random(9)
    terms = sorted({"".join(rng.choices("abcdefghij", k=7)) for _ in range(450)})
    rows = [(bytearray(" ".join(f"x{k} {t}" for t in terms), "utf-8"), 1) for k in range(3)]
    sample = spark.createDataFrame([*rows, (bytearray(b"x0 x1 x2 fine"), 0)], "text binary, label int")
    learned = toxicity.learn_terms(sample)
    assert set(terms) <= set(learned)
    few = [t for t in learned if t.startswith(terms[0][:4])]
    assert toxicity.TermAutomaton(few).match(["z" + terms[0][1:]]).tolist() == [toxicity.FUZZY]


def test_pipeline_returns_the_token_ids(spark, documents, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    import corpus_pipeline
    library = Tokenizer.from_file(tokenizer)
    rng = random.Random(8)
    texts = [" ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(40))
             for _ in range(5)]
    documents([*texts, texts[0], None, "short"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "an item that no text holds, made up for this test")],
                          "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    got = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert set(got) == set(range(5))
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (got[i]["ids"], got[i]["decoded"], got[i]["n_tokens"]) == (ids, decoded, len(ids))
        assert got[i]["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == sha256(decoded.encode()).hexdigest()
