"""Clusters, piece encoding and the manifest against plain versions, and on odd rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from quire.llm import centroid_clusters, jobs, merkle_manifest, piece_encoding


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_clusters(rows, k, rounds):
    """Clusters by comparing every vector with every centroid."""
    kept = [(i, [int(x) for x in np.floor(np.array(v, float) * 1024)]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha(f"3:{r[0]}"))[:k]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            members = [v for (_, v), c in zip(kept, found) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in kept}, centroids


def test_clusters_equal_a_plain_computation(spark):
    pick = np.random.default_rng(5)
    rows = [(i, (pick.normal(size=64) * 0.2 + pick.integers(0, 4)).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # many copies of one vector
    rows += [(400, None), (401, [0.5] * 63), (402, [0.5] * 63 + [None]), (403, [float("nan")] * 64), (404, [float("inf")] * 64), (405, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    expected, centroids = plain_clusters(rows, 8, 10)
    got = centroid_clusters.cluster_vectors(vectors).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
    assert all(list(r.centroid) == centroids[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(d for _, d in expected.values())}
    for cluster in {r.cluster for r in got}:
        assert {r.cluster_inertia for r in got if r.cluster == cluster} == {sum(d for c, d in expected.values() if c == cluster)}


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(None, [1.0] * 64), (2, [-1.0] * 64), (2, [-1.0] * 64)], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id or 0, r.distance) for r in centroid_clusters.cluster_vectors(few).collect()) == [(0, 0), (2, 0), (2, 0)]
    none = centroid_clusters.cluster_vectors(few.limit(0))
    assert none.count() == 0 and none.columns == centroid_clusters.cluster_vectors(few).columns


@pytest.fixture(scope="module")
def model():
    return piece_encoding.read_model()


def test_pieces_equal_those_of_the_library(model):
    encoder, library = piece_encoding.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(3)
    pieces = list(encoder.ids)
    texts = ["", " ", "   a  b ", "a▁b", "x\0y\r\n\tz", "ﬁ ½ é é 漢字かな 😀😀", "a" * 5000, "ab" * 3000, " " * 999, "=" * 777 + " -" * 99]
    texts += ["".join(pick.choices(pieces, k=pick.randint(1, 6))).replace("▁", " ") for _ in range(3000)]
    texts += ["".join(pick.choices("aeinrst é\n—", k=pick.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True), text


def test_encoding_keeps_other_rows_and_columns(spark, model):
    docs = spark.createDataFrame([(1, "Some words", "x"), (None, None, None), (1, "", "y")], "doc_id long, text string, ids string")
    encoded = piece_encoding.encode_texts(docs, model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = encoded.select("doc_id", "ids", piece_encoding.decode_ids("ids", model).alias("text"),
                          piece_encoding.ids_sha256("ids").alias("digest")).collect()
    assert [(r.doc_id, r.text) for r in rows] == [(1, "Some words"), (None, ""), (1, "")]
    assert rows[0].ids == library.encode("Some words", add_bos=True, add_eos=True) and rows[1].ids == [1, 2]
    assert rows[1].digest == hashlib.sha256(np.array([1, 2], "<u4").tobytes()).hexdigest()
    assert piece_encoding.encode_texts(docs.limit(0), model).count() == 0


def plain_tree(nodes):
    """Root of a list of nodes, and for each the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            paths[i] += nodes[place ^ 1 : (place ^ 1) + 1]
            at[i] = place // 2
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_manifest(docs):
    def leaf(d):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d.doc_id, d.source, d.lang, d.n_chars, d.text)))

    langs = sorted({d.lang for d in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((d for d in docs if d.lang == lang), key=lambda d: d.doc_id) for lang in langs}
    grown = {lang: plain_tree([leaf(d) for d in rows]) for lang, rows in trees.items()}
    root, tops = plain_tree([grown[lang][0] for lang in langs])
    return {d.doc_id: (leaf(d), grown[lang][0], root, sha("".join(path + top)))
            for lang, top in zip(langs, tops) for d, path in zip(trees[lang], grown[lang][1])}


DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_manifest_equals_a_plain_tree(spark):
    pick = random.Random(11)
    ids = pick.sample(range(-500, 3000), 700) + [2**62, -(2**62), 10**15]
    rows = [(i, pick.choice([None, "", "été", f"text {i}"]), pick.choices([None, "", "en", "é", "zz"], [1, 1, 9, 1, 0.01])[0],
             pick.choice([None, "s"]), pick.choice([None, i])) for i in ids]
    docs = spark.createDataFrame(rows, DOCS)
    expected = plain_manifest(docs.collect())
    made = merkle_manifest.build_manifest(docs.withColumn("root", F.lit("x")))
    got = made.select("*", merkle_manifest.fold("leaf", "proof").alias("folded"), merkle_manifest.proof_digest("proof").alias("digest")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.digest) for r in got} == expected
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)


def test_manifest_without_rows_and_with_ids_that_name_no_single_row(spark):
    rows = [(1, "a", "en", None, 1), (1, "a", "en", None, 1), (None, "b", "en", None, 1), (2, "c", "en", None, 1), (1, "a", "de", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = merkle_manifest.build_manifest(docs).collect()
    assert len(got) == 5 and all(r.leaf for r in got)
    assert sorted((r.doc_id, r.leaf == r.subroot) for r in got if r.root) == [(1, True), (2, True)]
    assert merkle_manifest.build_manifest(docs.filter("lang is null")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_job_finds_changed_documents(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    got = jobs.document_manifest(spark, folder).withColumn("fold", jobs.fold("doc_id", 7)).collect()
    docs = {d.doc_id: d for d in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = plain_manifest(docs.values())
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected
    assert all(r.verified == (r.fold != 0 or docs[r.doc_id].n_chars is None) for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_piece_job_equals_the_library(spark, data_dir, folder, model):
    folder, library = os.path.join(data_dir, folder), sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in jobs.document_pieces(spark, folder).collect()}
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(doc.text or "", add_bos=True, add_eos=True)
        row = got.pop(doc.doc_id)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == sha(library.decode(ids))
    assert not got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_job_equals_a_plain_computation(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected, centroids = plain_clusters([tuple(r) for r in vectors], 8, 10)
    got = jobs.vector_clusters(spark, folder).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
    assert all(r.centroid_sha256 == sha(",".join(map(str, centroids[r.cluster]))) for r in got)
