"""Spark ML models. Each trained model is saved to a new directory and reloaded from there for scoring."""
