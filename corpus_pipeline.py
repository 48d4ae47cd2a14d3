"""Prepares the document corpus for training, stage by stage.

Toxic documents go first, so that later stages work on less. One document of each
group of near duplicates stays. Documents that contain benchmark questions go,
personal data is masked, and what remains is encoded to tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import bpe_automaton, minhash_join, pii_field, template_match, toxicity
from tallyline.llm.queries import tokenizer
from tallyline.llm.shared import Scratch, rows_without, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not predicted to be toxic."""
    labels = table(spark, sf_dir, "labels").where(~toxicity.held_out())
    return toxicity.keep_civil(docs, toxicity.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    copies = minhash_join.near_duplicates(docs, similarity=0.8, words=5).where("not kept").select("doc_id")
    return rows_without(docs, Scratch(spark).table(copies.distinct(), "copies"), "doc_id")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no benchmark question."""
    return template_match.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii_field.mask(docs, pii_field.fit(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe_automaton.encode(docs, tokenizer("byte_bpe_50k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written before
    the next stage reads it, so a lost executor repeats one stage at most."""
    scratch, docs = Scratch(spark), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir), name)
    return docs
