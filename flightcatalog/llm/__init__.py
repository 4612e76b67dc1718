"""Jobs over text corpora and embeddings that prepare training data."""
