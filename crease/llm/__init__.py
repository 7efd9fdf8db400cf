"""Operators that prepare text, page and vector corpora for language-model
training: extraction, filtering, deduplication, mixing, packing, sharding and
scoring."""
