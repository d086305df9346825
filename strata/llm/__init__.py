"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames (quality rules, chat formatting, token counts,
byte-pair encoding, sharding, top-k search, source mixing, token files, near-duplicate groups,
licence scans) and the job that applies it to a folder of tables. Nothing outside this package
depends on it.
"""
