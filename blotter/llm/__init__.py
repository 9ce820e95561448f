"""Preparing text corpora for language-model training.

Quality rules, line and document deduplication, repeated-passage removal,
benchmark decontamination, licence scans, tokenizing, token files and
sharding. Every operator takes a DataFrame of documents and returns one; each
module ends with a ``run_*(spark, tables_dir)`` query over the stored tables.
"""
