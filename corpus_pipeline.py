"""From raw documents to token ids: rules, near copies, source mix, byte-pair encoding.

Each stage works on all documents that the one before it kept. ``run`` writes every stage's result to
the shared folder and reads it back, so a stage never repeats the work of earlier ones.
"""

from pyspark.sql import DataFrame, SparkSession

from strata.llm import bpe_automaton, mixing, quality_rules, simhash
from strata.llm.pieces import default_tokenizer
from strata.sources.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def mix_document_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many words as before, in the flattest mix of sources that reads none more than four times."""
    return mixing.take_mix(docs, most_repeats=4.0)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them."""
    return bpe_automaton.encode_and_decode(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_document_sources),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "pipeline/" + name.replace(" ", "_"))
    return docs
