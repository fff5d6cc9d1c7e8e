"""Delay, cancellation and weather models, trained with MLlib."""
