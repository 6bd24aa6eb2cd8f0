"""Exact duplicates, the Merkle manifest and filter orders against plain versions of what they compute."""

import re
from collections import Counter
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ferry.llm import exact, filter_orders, manifest

LONG = "several words make up this long text and then some more " * 900


def made_up_rows():
    """Invented rows: copies, near copies, odd white space, nulls, repeated and missing ids."""
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b ", "A b", LONG, LONG.replace(" ", "\n "), LONG + "x",
             "Ä é é", "X Y Z $", "w " * 120, "100% Ü"]
    rows = [(i, texts[i % 15], [None, "de", "en", ""][i % 4], [None, "b", "a", "é", ""][i % 7 % 5], i * 3)
            for i in range(90)]
    return rows + [rows[7], rows[7], (None, "a b", None, None, None), (None, "alone", "en", "b", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        made_up_rows(), "doc_id long, text string, lang string, source string, n_chars long").repartition(5)


def plain(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def check_duplicates(docs):
    rows = docs.collect()
    sizes = Counter(plain(r.text) for r in rows)
    least = {}
    for r in rows:
        if r.doc_id is not None:
            least[plain(r.text)] = min(least.get(plain(r.text), r.doc_id), r.doc_id)
    found = exact.find_duplicates(docs.withColumns({"whole": F.col("text"), "Kept": F.lit("x")})).collect()
    assert sorted((str(r.doc_id), plain(r.whole), r.keep_id, r.group_size) for r in found) == sorted(
        (str(r.doc_id), plain(r.text), least.get(plain(r.text)), sizes[plain(r.text)]) for r in rows)
    assert Counter(plain(r.whole) for r in found if r.kept) == Counter(dict.fromkeys(sizes, 1))
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_match_a_plain_grouping(docs):
    check_duplicates(docs)
    assert exact.find_duplicates(docs.where("false")).count() == 0


def test_chunks_with_one_identifier_get_others(docs, monkeypatch):
    strong = exact.identifier
    seeds = []

    def weak(chunk, seed):  # different chunks clash under the first seeds
        seeds.append(seed)
        return strong(chunk, seed) if seed > 1 else strong(F.length(chunk) % (3 + seed), seed)

    monkeypatch.setattr(exact, "identifier", weak)
    check_duplicates(docs)
    assert max(seeds) == 2


def test_chunks_join_to_the_text_and_follow_the_content(spark):
    text = " ".join(sha256(str(i).encode()).hexdigest()[:i % 9 + 1] for i in range(9000))
    row = spark.createDataFrame([(text, "new start " + text)], "a string, b string").select(
        exact.chunks(F.col("a")), exact.chunks(F.col("b"))).first()
    assert "".join(row[0]) == text and "".join(row[1]) == "new start " + text
    assert len(set(row[0]) & set(row[1])) > 0.8 * len(row[0]) > 10


def test_filter_orders_match_a_simulation(docs):
    marked = docs.select("lang", *((F.coalesce("n_chars", F.lit(1)) % m == 0).alias(name)
                                   for name, m in [("A", 2), ("B", 5), ("C", 7), ("good", 4)]),
                         F.lit("extra").alias("kept"))
    found = {(r.lang, r.filter_order, r.step): r for r in
             filter_orders.audit_orders(marked, "lang", [*"ABC"], ["good"]).collect()}
    rows = marked.collect()
    parts = {r.lang for r in rows}
    assert len(found) == len(parts) * 18
    for part in parts:
        removed_by = Counter()
        for order in permutations("ABC"):
            left = [r for r in rows if r.lang == part]
            for step, name in enumerate(order, 1):
                out, r = [x for x in left if x[name]], found[part, "".join(order), step]
                left = [x for x in left if not x[name]]
                removed_by[name] += len(out)
                fails = [x for x in rows if x.lang == part and x[name]]
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) == (
                    len(left), len(out), len(fails) - len(out),
                    sum(x.A + x.B + x.C == 1 for x in fails), sum(x.good for x in out))
        assert all(r.shapley == removed_by[r.filter_order[r.step - 1]] for k, r in found.items() if k[0] == part)
    assert filter_orders.audit_orders(marked.where("false"), "lang", ["A"], []).count() == 0


def test_counts_beyond_32_bits_stay_in_their_fields():
    one = filter_orders.packed_outcomes(0b001, 2, 1)
    many = (1 << 62) * one
    assert many.to_bytes(4 * 5 * 8, "little").count(bytes([0] * 7 + [0x40])) == one.bit_count()


def test_faults_of_texts_and_copies(spark):
    rows = [(1, "w " * 120), (2, "w " * 120), (3, " ".join(map(str, range(100)))), (4, "Ab c"), (5, ""),
            (None, "Ab c"), (3, "x|y"), (6, "ÄÖ " * 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = filter_orders.copies_of_earlier(
        frame.select("*", *(c.alias(n) for n, c in filter_orders.text_faults(F.col("text")).items())), "text")
    marks = {(r.doc_id, r.text[:4]): "".join(n for n in "ABCD" if r[n]) + "E" * r.copy for r in found.collect()}
    assert marks == {(1, "w w "): "B", (2, "w w "): "BE", (3, "0 1 "): "", (4, "Ab c"): "AC", (5, ""): "A",
                     (None, "Ab c"): "ACE", (3, "x|y"): "AD", (6, "ÄÖ Ä"): "AB"}


def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        nodes = levels[-1]
        levels.append([plain_digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)])
    return levels


def plain_proof(levels, at):
    beside = []
    for nodes in levels[:-1]:
        run = at // 16 * 16
        beside += nodes[run:at] + nodes[at + 1:run + 16]
        at //= 16
    return beside


@pytest.mark.parametrize("leaves", [1, 2, 15, 16, 17, 32, 255, 256, 257, 4080, 4096])
def test_positions_in_the_log_address_every_node(leaves):
    digests = [plain_digest(str(i)) for i in range(leaves)]
    levels, top = plain_tree(digests), manifest.height(leaves)
    log = manifest.append_log(digests, top)
    assert top == len(levels) - 1 and len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[manifest.position(level, i, leaves, top)] for i in range(len(nodes))] == nodes


def check_manifest(frame, levels=3):
    """Compare with trees built on lists. ``frame`` has doc_id, source, leaf and now."""
    rows = sorted(frame.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf))
    trees = {}
    for r in rows:
        trees.setdefault(r.source, []).append(r)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    nodes = {s: plain_tree([r.leaf for r in trees[s]]) for s in order}
    over = plain_tree([nodes[s][-1][0] for s in order])
    wanted = []
    for at, source in enumerate(order):
        for i, r in enumerate(trees[source]):
            proof = plain_digest(*plain_proof(nodes[source], i), *plain_proof(over, at))
            wanted.append((str(r.doc_id), r.leaf, nodes[source][-1][0], over[-1][0], proof, r.now == r.leaf))
    found = manifest.check_rows(manifest.build_manifest(frame, ("now",), levels), "now").collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(wanted)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_manifest_matches_trees_of_lists(docs):
    columns = {c: F.col(c) for c in docs.columns}
    leaf = manifest.leaf_digest(columns)
    frame = docs.select("doc_id", "source", leaf.alias("leaf"),
                        F.when(F.col("doc_id") % 3 == 0, manifest.leaf_digest(columns | {"text": F.upper("text")}))
                        .otherwise(leaf).alias("now"))
    check_manifest(frame)
    first = next(r for r in docs.select("*", leaf.alias("leaf")).collect() if r.doc_id == 0)
    assert first.leaf == plain_digest("1:0", "-", "-", "-", "1:0")


@pytest.mark.parametrize("levels", [1, 2])
def test_manifest_of_many_tiers(spark, levels):
    frame = spark.range(5000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 4200, "big").otherwise((F.col("id") % 40).cast("string")).alias("source"),
        F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("leaf")).withColumn("now", F.col("leaf"))
    check_manifest(frame, levels)


def test_manifest_of_no_rows(docs):
    frame = docs.where("false").select("doc_id", "source", F.lit("").alias("leaf"), F.lit("").alias("now"))
    built = manifest.build_manifest(frame, keep=("now",))
    assert built.root is None and manifest.check_rows(built, "now").count() == 0


def test_documents_of_a_folder(spark, sf0001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in manifest.tampered_documents(spark, sf0001).collect():
        text = docs[r.doc_id].text or ""
        changed = crc32(str(r.doc_id).encode()) % 5 == 0 and re.search("[A-Z]", text)
        assert r.verified == (not changed)
    for r in exact.exact_duplicates(spark, sf0001).collect():
        assert r.text_sha256 == plain_digest(plain(docs[r.doc_id].text))
        assert plain(docs[r.keep_id].text) == plain(docs[r.doc_id].text)
    counts = filter_orders.filter_interactions(spark, sf0001).where("step = 5").groupBy("part").agg(
        F.min("kept").alias("low"), F.max("kept").alias("high"), F.count("*").alias("orders")).collect()
    assert {r.part for r in counts} == {d.lang or "" for d in docs.values()}
    assert all(r.low == r.high and r.orders == 120 for r in counts)
