"""The corpus operators over the tables of one folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import (
    bpe_automaton, embedding_graph, minhash_join, perspectives, pii_field, repeated_passages, repetition, template_match,
    token_files, toxicity,
)
from tallyline.llm.shared import Scratch, table


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return minhash_join.near_duplicates(table(spark, folder, "documents"), similarity=0.8, words=4)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~toxicity.held_out())
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted", "evidence")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-pair tokens and decoded again, as digests."""
    return bpe_automaton.round_trip(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def benchmark_questions_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark questions, with the questions."""
    return template_match.find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = table(spark, folder, "documents")
    return pii_field.find(docs, pii_field.fit(docs))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between vectors of one label with a cosine of at least 0.93."""
    return embedding_graph.near_duplicates(table(spark, folder, "embeddings"), least=0.93)


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would continue it."""
    return perspectives.rotate(table(spark, folder, "conversations"))


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads them back."""
    docs = table(spark, folder, "documents")
    return token_files.read(token_files.write(docs, tokenizer("word_bpe_49k.json"), f"{Scratch(spark).path}/tokens"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that occur earlier."""
    return repeated_passages.remove_repeats(table(spark, folder, "documents"), length=100)


def texts_that_repeat_themselves(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it stays."""
    return repetition.judge(table(spark, folder, "documents")).drop("spans")
