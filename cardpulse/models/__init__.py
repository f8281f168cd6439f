"""Fraud model training, persistence and inference on feature vectors."""
