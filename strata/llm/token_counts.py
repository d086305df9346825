"""Token counts of documents by a map-side lookup in two tiers.

The token counts of frequent pieces are broadcast as one table. A worker looks up each piece of its
documents there, encodes the misses with the tokenizer and keeps their counts in a bounded cache.
Documents never leave their partition, and no piece is shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_keys import packed, travel_type, unpacked
from strata.llm.pieces import TextEncoder, default_tokenizer, frequent_pieces


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 limit: int = 512) -> DataFrame:
    """Per row: ``key``, the text's UTF-8 bytes, its tokens, and whether these exceed ``limit``.

    Special strings inside a text count as the tokenizer treats them; none are added. Null and empty
    texts have no tokens. Repeated rows each get a count, and so do rows without a key. ``tokenizer_file`` is read here, not on
    the executors.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    spark = docs.sparkSession
    counts = TextEncoder(spec, len).after_space(frequent_pieces(docs, text))
    shared = spark.sparkContext.broadcast((spec, counts))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(shared.value[0], len, shared.value[1])
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [sum(encoder.values(t)) for t in batch["text"]]})

    whole = F.coalesce(F.col(text), F.lit(""))
    kind = docs.schema[key].dataType
    rows = docs.select(packed(F.col(key), kind).alias("key"), F.octet_length(whole).cast("long").alias("n_bytes"),
                       whole.alias("text"))
    counted = rows.mapInPandas(count, f"key {travel_type(kind)}, n_bytes long, n_tokens long")
    return counted.select(unpacked(F.col("key"), kind).alias(key), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a context of 512 tokens."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        tokenizer_file or default_tokenizer("byte_bpe_50k.json"))
