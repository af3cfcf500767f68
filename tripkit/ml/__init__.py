"""Tip-prediction features and models on Spark ML."""
