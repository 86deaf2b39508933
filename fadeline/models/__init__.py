"""Remaining useful life models, with hyperparameter tuning and evaluation."""
