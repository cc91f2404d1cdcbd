"""Preparing text corpora for language-model training.

Quality filtering, near-duplicate and repeated-passage removal, private-data
replacement, language identification, mixing, tokenisation and packed token
files, secret scans and exact vector search, each as a Spark job over tables
of documents or vectors.
"""
