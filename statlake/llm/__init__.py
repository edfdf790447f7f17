"""Preparation of training text: filtering, deduplication, search, mixing, sharding and packing."""
