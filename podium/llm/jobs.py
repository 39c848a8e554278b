"""Ready jobs over a folder of input tables: each operator on its whole table, with result digests."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.byte_bpe import decode_tokens, encode_texts
from podium.llm.contamination import find_contamination
from podium.llm.filter_audit import audit_filters, flag_documents
from podium.llm.language import predict_languages, train_languages
from podium.llm.near_duplicates import group_near_duplicates
from podium.llm.packing import pack_documents
from podium.llm.quality import score_quality, train_quality
from podium.llm.repeated_passages import remove_repeats
from podium.llm.secret_scan import KINDS, scan_secrets
from podium.llm.top_k import nearest_vectors
from podium.llm.vector_codes import compress_vectors
from podium.llm.warc_archive import read_archive, write_archive
from podium.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A quarter of all documents, by id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _span_text(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined, ordered by start, then kind."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: plain ones by kind and digest, and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    counts = [F.size(F.array_remove(F.transform("base.kind", lambda k: k == kind), False))
              .cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_text("base"), 256).alias("base_sha256"),
                        _span_text("found").alias("spans"), "layers", "unopened")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences; the vocabulary is in $TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned outside the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    model = train_languages(documents, ~held_out())
    return predict_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in every document, and whether they make up a twentieth of it."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hits = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def is_contaminated() -> Column:
    """At least a twentieth of the words, and one at least, lie in benchmark windows."""
    return (F.size("hits") > 0) & (20 * F.size("hits") >= F.col("n_words"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned outside the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    model = train_quality(documents, read_table(spark, folder, "labels"), ~held_out())
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to an archive and read back: type, reference and payload digest."""
    path = run_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without any passage of 200 bytes that occurs twice."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), keep_first=False)
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order."""
    return audit_filters(flag_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level BPE ids and decoded again; the ranks are in $TOKENIZER_DIR."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents"), ranks_file)
    return decode_tokens(encoded.drop("starts"), ranks_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook places, with its error and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.equal_null(coded["label"], by_label["label"])).select(
        "vec_id", F.array_join(F.transform("code", lambda place: F.lower(F.lpad(F.hex(place), 2, "0"))), "")
        .alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
