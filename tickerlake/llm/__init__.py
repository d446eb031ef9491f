"""Preparation of language-model training data.

Quality rules, licence and secret scans, toxicity filtering, near-duplicate
removal, byte-pair encoding, sequence packing, language-model scoring, exact
vector search and web archives, each as a Spark job over whole tables.
"""
