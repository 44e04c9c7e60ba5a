"""Training-data operations on Spark: cleaning, deduplication, mixing and encoding of text corpora."""
