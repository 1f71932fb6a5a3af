"""The operators of this package applied to the tables of a dataset folder.

Every function takes the session and the folder and returns one row per
document, page or vector, with digests of texts in place of the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meetflow import session
from meetflow.llm import (
    decontamination,
    embedding_duplicates,
    filter_audit,
    html_text,
    language,
    lexical_search,
    line_dedup,
    mixing,
    near_duplicates,
    token_files,
    toxicity,
    url_rules,
)
from meetflow.llm.shared import table

# A large source is held back a little; other languages than English and long
# texts get somewhat more weight than they have in most crawls.
MIX = mixing.Targets(
    source_power=0.9,
    lang={"en": 0.58, "de": 0.16, "fr": 0.15, "es": 0.11},
    topic={"note": 0.05, "article": 0.6, "long read": 0.35},
    size=0.5,
)
TOKENIZER = "word_bpe_49k.json"
# Which parts of the web to take pages from: host, path, verdict.
URL_RULES = """
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
"""


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled to reach the target mix, with their probabilities."""
    documents = table(spark, folder, "documents")
    chosen = mixing.sample(documents, mixing.text_form(F.col("text")), MIX)
    return chosen.select("document.doc_id", "document.source", "document.lang", "tokens", "factor", "probability")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it is in."""
    found = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of training."""
    documents = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    filters = language.train(documents.where(~held_out))
    return language.identify(documents, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and list them as read back from the files."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.read(spark, token_files.write(table(spark, folder, "documents"), path, session.job_folder(spark, "token_files")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others repeat them."""
    kept = line_dedup.without_repeated_lines(table(spark, folder, "documents"))
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of every embedding."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, folder, "embeddings"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """A model of the labelled documents, less the fifth that is held out."""
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return toxicity.train(toxicity.labelled_texts(table(spark, folder, "documents"), labels))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    scored = toxicity.score(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules for hosts and paths let each page in."""
    rules = spark.sql(f"select * from values {URL_RULES} as rules(host, path, verdict)")
    return url_rules.judge(table(spark, folder, "pages").select("page_id", "url"), rules).select("row.page_id", "host", "path", "rule", "verdict")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order they can run in."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
