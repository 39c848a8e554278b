"""From raw documents to packed training sequences, in stages that each write their result.

Every stage but the last takes documents and returns the documents it keeps, with the same
columns. ``run`` chains them through tables in the shared folder, so a stage that fails can be
run again from the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.contamination import find_contamination
from podium.llm.jobs import is_contaminated, read_table
from podium.llm.language import UNDETERMINED, predict_languages, train_languages
from podium.llm.near_duplicates import group_near_duplicates
from podium.llm.packing import pack_documents
from podium.llm.secret_scan import scan_secrets
from podium.session import run_dir
from podium.sources.store import store

#: A document in which no language makes up this share of the text is not usable prose.
LEAST_LANGUAGE_SHARE = 0.5


def whole_rows(docs: DataFrame) -> DataFrame:
    """The documents with their whole rows in place of ids, for operators that hand ids through.

    No row is looked up by its id afterwards, so rows without an id, or with a repeated one, stay.
    """
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def keep_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one main language; texts without letters and even mixtures go.

    Where no document is labelled with a language, all texts with letters stay.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (predict_languages(whole_rows(docs), model)
            .where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
            .select("doc_id.*"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the first as the rows are stored here."""
    rows = store(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("document")),
                 run_dir(spark, "numbered-documents"))
    groups = group_near_duplicates(rows.select("doc_id", "document.text"))
    return rows.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_contamination(whole_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated()).select("doc_id.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials cut out of their texts and n_chars counted anew."""
    count = F.length("redacted").cast(docs.schema["n_chars"].dataType)
    return (scan_secrets(whole_rows(docs)).select("doc_id.*", "redacted")
            .withColumns({"text": F.coalesce("redacted", "text"), "n_chars": F.coalesce(count, "n_chars")})
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language ID", keep_by_language),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last one's stored result."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
