"""Preparation of text corpora for model training: language, duplicates, mixing, sharding, packing and scoring."""
