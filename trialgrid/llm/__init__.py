"""Preparing text corpora for language-model training: archives, privacy, quality, deduplication,
similarity search, language-model scoring, source mixing and sequence packing.

Every operator takes DataFrames and returns DataFrames; intermediate tables go to the shared folder named
by ``spark.checkpoint.dir``.  Text columns may hold nulls, which count as empty text.
"""
