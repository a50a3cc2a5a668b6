"""Preparing text and vectors for language-model training: filtering, deduplication, mixing,
tokenizing, sharding, sanitising and nearest-neighbour search over document tables."""
