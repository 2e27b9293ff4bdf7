"""Prepare text corpora for language-model training: filtering, deduplication, scoring, tokenising and sharding."""
