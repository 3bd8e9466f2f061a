"""From raw documents to token ids: the corpus operators in the order a training set needs them.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the columns it
was given; the last returns token ids in place of the text.  :func:`run` writes every stage's
result to the session's shared folder and hands the written table to the next, so a lost
executor costs at most the stage at hand.

Null texts count as empty and are rejected by the first stage.  Documents without an id are kept
only if no copy has one, and then once.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.bpe import encode_texts
from paddock.llm.decontaminate import without_leaks
from paddock.llm.jobs import table, vocabulary_file
from paddock.llm.language import UNKNOWN, identify_language, learn_profiles
from paddock.llm.repeats import remove_repeats
from paddock.llm.simhash import near_duplicate_groups
from paddock.sources.store import save_run_table

#: Below this cosine with every language a text is no running text of any of them.
LEAST_LIKENESS = 0.05


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the corpus's languages, as learned from its labelled documents."""
    found = identify_language(docs, learn_profiles(docs))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LIKENESS)).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near-duplicates.

    Rows are told apart by id and text, since ids can be missing or repeat.
    """
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest")).alias("key"),
        F.struct(*docs.columns).alias("row"),
    )
    groups = near_duplicate_groups(rows.select("key", "row.text"), id="key")
    copies = groups.filter("key != component").select("key").distinct()
    same = Window.partitionBy("key").orderBy("key")
    return (
        rows.join(copies, "key", "left_anti")
        .withColumn("number", F.row_number().over(same))
        .filter("number = 1")
        .select("row.*")
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the byte strings of length 200 that occur twice; halves of cut characters go too.

    Documents of which nothing is left are dropped.  A column ``n_chars`` is brought up to date.
    """
    cut = remove_repeats(docs, length=200)
    kept, changed = F.col("kept").cast("string"), F.col("n_removed") > 0
    texts = cut.filter(~(changed & (F.octet_length("kept") == 0)))
    texts = texts.select("row.*", F.when(changed, without_cut_characters(kept)).otherwise(kept).alias("text"))
    if "n_chars" in docs.columns:
        texts = texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return texts.select(docs.columns)


def without_cut_characters(text: Column) -> Column:
    """``text`` without bytes that form no character; replacement characters of the text itself stay."""
    mark = "\ufdd0"  # a code point that stands for no character; where a text holds it, it is escaped as well
    escapes = [(mark, mark + "0"), ("\ufffd", mark + "1")]
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with other numbers, names or units."""
    return without_leaks(docs, table(spark, folder, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids (``ids``: little-endian unsigned 32-bit integers) and their number."""
    return encode_texts(docs, vocabulary_file()).select(
        "row.*", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    )


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("repeats", cut_repeats),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the written token table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save_run_table(spark, stage(spark, docs, folder), f"corpus-{name}")
    return docs
