"""Each operator against a plain version of what it computes, on small rows with odd ones among them."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ferry.llm import (bpe, components, imatch, langid, licenses, mixing, passages, personal, quality,
                       simhash, vectors)

ODD = [None, "", " \n\t ", "a", "é" * 50, "word " * 3000, "12 @ +1 ...", "\0 x"]


def made_up_texts(n=60, seed=1, words=120):
    """Invented prose: random words, with copies, near copies and a shared passage."""
    rng = random.Random(seed)
    stock = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    shared = [rng.choice(stock) for _ in range(50)]
    texts = []
    for i in range(n):
        own = [rng.choice(stock) for _ in range(words)]
        if i % 5 == 1:
            own[20:20] = shared
        if i % 7 == 2:
            own = texts[-1].split()
            own[rng.randrange(len(own))] = "changed"
        texts.append("  ".join(own) if i % 3 else " ".join(own))
    return [*texts, texts[0], *ODD]


@pytest.fixture(scope="module")
def docs(spark):
    """doc_id and text, and extra columns whose names the operators use for results."""
    rows = [(i, t, "src0" if i % 3 else None, 1.5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double")


def empty(docs):
    return docs.where("false")


def test_repeated_passages_match_a_count_of_all_windows(docs):
    words = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert len(found) == len(words)
    for doc_id, own in words.items():
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept) == (
            len(own), len(gone), kept)
    assert passages.remove_repeated_passages(empty(docs)).count() == 0


def test_simhash_groups_match_all_pairs(docs):
    def brute(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: brute(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(None, 3), (5, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_languages_of_held_out_texts(spark, sf001):
    every = spark.read.parquet(f"{sf001}/documents.parquet")
    identifier = langid.train(every.where(langid.learnable()))
    held = langid.identify(every.where(~langid.learnable()), identifier).collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert not any(r.rejected for r in held)


def test_languages_of_odd_texts(docs, spark, sf001):
    identifier = langid.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = {r.doc_id: r for r in langid.identify(docs, identifier).collect()}
    for row in docs.collect():
        has_letter = any(c.isalpha() for c in row.text or "")
        assert (found[row.doc_id].lang_pred == "und") == (not has_letter)
        assert 0 <= found[row.doc_id].score <= 1
    # Invented: letters that no learned language puts together.
    junk = spark.createDataFrame([(1, "xqzjwvk" * 60)], "doc_id long, text string")
    assert langid.identify(junk, identifier).first().rejected


def test_personal_data(spark, sf001):
    # Invented addresses and numbers.
    text = "é ann.b@mail.example.com, 10.20.30.40 300.1.1.1, 4111 1111 1111 1111 or +1 (555) 010-9999."
    assert [(k, text[a:b]) for a, b, k in personal.pattern_spans(text)] == [
        ("email", "ann.b@mail.example.com"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    every = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    tagger = personal.train(every)
    texts = [r.text for r in every.where("text rlike '[0-9@]'").collect()]
    marked = personal.network_spans(texts, tagger, personal.character_classes())
    wanted = [set(personal.pattern_spans(t)) for t in texts]
    hits = sum(len(w & set(m)) for w, m in zip(wanted, marked))
    assert hits > 0.7 * sum(map(len, wanted))
    rows = spark.createDataFrame([(1, text), *((i + 2, t) for i, t in enumerate(ODD))], "doc_id long, text string")
    found = personal.find_personal_data(rows, tagger).orderBy("doc_id").collect()
    assert (found[0].n_email, found[0].n_ip, found[0].n_card, found[0].n_phone) == (1, 1, 1, 1)
    assert found[1].spans == found[2].spans == ""
    masked = personal.mask_personal_data(rows, tagger).orderBy("doc_id").collect()
    assert masked[0].text == "é <email>, <ip> 300.1.1.1, <card> or <phone>."
    assert masked[1].text is None


def test_licenses(spark):
    rows = ["Released under the MIT License. The MIT-license!", None, "", "mit", "GNU General Public License",
            licenses.NOTICES["bsd"].replace("binary", "binary and other").upper() + " x " * 50,
            "Licensed under CC BY-NC 4.0."]
    frame = spark.createDataFrame(list(enumerate(rows)) + [(0, rows[0])], "doc_id long, text string")
    found = licenses.scan_licenses(frame).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (2, 3, 6, "mit", "mit")] * 2 + [(0, None, None, "", "")] * 3 + [
        (1, 1, 1, "gpl", "gpl"), (0, None, None, "", "bsd"), (0, None, None, "", "cc-by-nc")]
    assert licenses.scan_licenses(frame.where("false")).count() == 0


def test_repeated_or_scattered_words_of_a_notice_are_no_license(spark):
    cut = licenses.NOTICES["bsd"].split()
    rows = ["4.0 " * 5, "4.0 " * 50, "by 4.0 4.0 cc by cc by under cc licensed under 4.0",
            "licensed under cc by " + "4.0 " * 9, " ".join(cut[:9] + ["new"] + cut[9:16] + cut[17:])]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    found = found.orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["", "", "", "cc-by", "bsd"]
    assert [r.score for r in found[:2]] == [0.2, 0.2]


def test_encoding_equals_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    special = docs.sparkSession.createDataFrame([(1000, "a<|endoftext|> b  aaaaaaa  \n x", "", 0.0)], docs.schema)
    found = bpe.encode_documents(docs.union(special), bpe.read_tokenizer(path)).collect()
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.union(special).collect()}
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (ids, len(ids), texts[row.doc_id])


def test_quality_of_held_out_texts(spark, sf001):
    every = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    network = quality.train(every.where(quality.learnable()), labels)
    held = quality.score_quality(every.where(~quality.learnable()).join(labels, "doc_id"), network).collect()
    good, bad = ([r.score for r in held if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for g in good] for b in bad]) > 0.9
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, network).collect())


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * (0.02 if i % 40 < 6 else 0.5)).tolist(), i % 2)
            for i in range(400)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0),
             (904, rows[0][1], None), (905, [None] * 16, 1), (906, [], 1), (907, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in vectors.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), g) for i, v, g in rows[:401]]
    links = {i: [j for j, w, h in usable if j != i and g == h and v @ w >= 0.98] for i, v, g in usable}
    assert len(found) == len(rows)
    assert all(found[i].n_links == len(own) for i, own in links.items())
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(901, 908))


def test_links_of_a_group_spread_over_many_cells(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=24) + rng.normal(size=(9000, 24)) * 0.13
    every = np.concatenate([near, rng.normal(size=(3000, 24))])
    every /= np.linalg.norm(every, axis=1, keepdims=True)
    found = vectors.near_duplicates(spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(every)], "vec_id long, embedding array<double>, label int"))
    n_links = [r.n_links for r in found.orderBy("vec_id").collect()]
    assert n_links == [n - 1 for at in range(0, len(every), 1000)
                       for n in (every[at:at + 1000] @ every.T >= 0.98).sum(1).tolist()]


def test_a_large_group_is_compared_in_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 50)
    blocks, deal = [], vectors._pairs_of_blocks
    monkeypatch.setattr(vectors, "_pairs_of_blocks", lambda *a: blocks.append(deal(*a)) or blocks[0])
    rng = np.random.default_rng(7)
    rows = [(i, (np.ones(8) + rng.normal(size=8) * 0.01).tolist(), 0) for i in range(600)]
    found = vectors.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(599, 0)}
    assert max(r["count"] for r in blocks[0].groupBy("kind", "low", "high").count().collect()) < 200


def test_two_dense_sets_that_link_are_one_group(spark):
    rng = np.random.default_rng(6)
    centres = np.eye(512)[:1] + np.outer([0, 0.15], np.eye(512)[1])
    rows = [(i, (centres[i % 2] + rng.normal(size=512) * 0.001).tolist(), 0) for i in range(140)]
    found = vectors.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(139, 0)}


def test_fingerprints_tell_edited_texts_from_others(docs):
    found = {r.doc_id: r for r in imatch.compare_with_edits(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    for i, doc_id in enumerate(order):
        text, after = texts[doc_id], texts[order[(i + 1) % len(order)]]
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0].fingerprint == found[60].fingerprint
    assert np.mean([r.near_edited for r in found.values()]) > np.mean([r.near_next for r in found.values()])


def test_mix_meets_weights_and_repetition_limit(spark):
    rows = [(i, "w " * (1 + i % 9), ["big", "mid", "low", None][min(3, i % 10 // 3)] if i % 5 else "big")
            for i in range(4000)] + [(5000, None, "none"), (5001, "", "none")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                               max_repeats=1.4).collect()
    assert len(mixed) == len(rows)
    total, have, got, weight = sum(r.n_tokens for r in mixed), Counter(), Counter(), {}
    for r in mixed:
        have[r.source] += r.n_tokens
        got[r.source] += r.n_tokens * r.copies
        weight[r.source] = r.weight
    assert abs(sum(weight.values()) - 1) < 1e-9
    for source in have:
        assert abs(got[source] - weight[source] * total) <= 9
        assert weight[source] * total <= 1.4001 * have[source]
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
