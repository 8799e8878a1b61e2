"""PCA whitening of embeddings, using an eigendecomposition built from rank-one updates."""
