"""Training, persistence and inference for vectorizers and classifiers, built on MLlib."""
