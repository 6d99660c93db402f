"""Operators that prepare text corpora, embeddings and crawled pages for model training."""
