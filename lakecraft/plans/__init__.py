"""Logical plans of the lakehouse: silver models, gold marts and analyses."""
