"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every job has the signature ``job(spark, folder)`` and returns digest columns that identify the
operator's full output (texts, token ids, spans) without carrying it along.  The folder holds
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Jobs that need a vocabulary take the folder with the tokenizer files, by default the one that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.bpe import encode_texts
from paddock.llm.decontaminate import leaked_documents
from paddock.llm.language import identify_language, learn_profiles
from paddock.llm.neighbours import nearest_neighbours
from paddock.llm.page_text import main_text
from paddock.llm.quality import STATISTICS, learn_rules, with_statistics
from paddock.llm.repeats import remove_repeats
from paddock.llm.shingle_join import shared_shingle_groups
from paddock.llm.simhash import near_duplicate_groups
from paddock.llm.token_store import read_tokens, with_checksum, write_tokens
from paddock.session import run_folder
from paddock.sources.store import save_run_table

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _remainder(doc_id: str, divisor: int) -> Column:
    """A stable split of documents: the CRC-32 of the id's text, modulo ``divisor``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % divisor


def token_store_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokenise all documents into a selective-read Parquet store; report each one's place and checksum in it."""
    path = run_folder(spark, "token-store")
    write_tokens(table(spark, folder, "documents"), path, vocabulary_file(tokenizers), END_OF_DOCUMENT)
    stored = read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids")
    return with_checksum(stored)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprint over 3-word shingles, linked at 3 bits or fewer."""
    return near_duplicate_groups(table(spark, folder, "documents"), words_per_shingle=3, max_bits=3).withColumnRenamed(
        "component", "component_id"
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document over links of 0.85 or more Jaccard similarity between sets of 4-word shingles."""
    return shared_shingle_groups(table(spark, folder, "documents"), words_per_shingle=4, percent=85).withColumnRenamed(
        "component", "component_id"
    )


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once all byte strings of length 200 that occur twice are cut out."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=200).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them again; report digests of both."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary_file(tokenizers), decode=True).select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder("doc_id", 4) == 2
    profiles = learn_profiles(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", "text"), profiles).select(
        "row.doc_id", (_remainder("row.doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it found and whether its values were changed."""
    return leaked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all embeddings."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, free of menus, footers, adverts and markup."""
    return main_text(table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labelled documents is held out from learning."""
    docs = with_statistics(table(spark, folder, "documents").select("doc_id", "text"))
    docs = save_run_table(spark, docs.select("row.doc_id", *STATISTICS), "quality")
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    held_out = _remainder("doc_id", 3) == 1
    rules = learn_rules(docs.join(labels, "doc_id").filter(~held_out), "quality")
    return docs.select("doc_id", held_out.alias("held_out"), rules.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
