"""Jobs over a folder of tables: each takes (spark, folder) and applies one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    centroid_clusters,
    decontamination,
    host_quality,
    language_model,
    licenses,
    main_text,
    merkle_manifest,
    near_duplicates,
    personal_data,
    piece_encoding,
    repeated_passages,
    source_mix,
    toxicity,
)
from quire.sources.tables import read_table


def fold(doc_id: str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a row by the CRC-32 of its id as text; a NULL id counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of the six folds in seven that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    model = language_model.train(docs.filter(~F.col("held_out")))
    return language_model.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, by its own text and by its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return host_quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weights 1, 2, 3 over the sources."""
    return source_mix.mix_sources(read_table(spark, folder, "documents")).drop("source")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(docs).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.col("fixed_sha256").alias("base_sha256"), "spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the place and similarity of the best window."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents of four folds in five."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, folder, "labels").filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train(docs.filter(~F.col("held_out")), labels.filter(fold("doc_id", 5) != 0))
    return toxicity.score(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.find_classes(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name, with the notice found and its place."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur twice in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with squared distances and a digest of each centroid."""
    clustered = centroid_clusters.cluster_vectors(read_table(spark, folder, "embeddings"))
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text they decode to."""
    model = piece_encoding.read_model(model_path)
    encoded = piece_encoding.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          piece_encoding.ids_sha256("ids").alias("ids_sha256"),
                          F.sha2(piece_encoding.decode_ids("ids", model), 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash manifest by language, and a drill of its check.

    For the drill, about one document in seven is taken to have one character more in ``n_chars`` than the manifest
    recorded; ``verified`` shows that the check finds these and no others.
    """
    docs = read_table(spark, folder, "documents")
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in merkle_manifest.COLUMNS]
    docs = docs.withColumn("_changed", F.when(fold("doc_id", 7) == 0, merkle_manifest.row_digest(changed)))
    rows = merkle_manifest.build_manifest(docs, keep=("_changed",))
    rows = rows.withColumn("folded_root", merkle_manifest.fold(F.coalesce("_changed", "leaf"), F.col("proof")))
    return rows.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest("proof").alias("proof_sha256"),
                       "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
