"""Shared helpers for validating scored populations."""

import pandas as pd

CONFUSION_CELLS = ["tp", "fp", "fn", "tn"]


def confusion_matrix(labels, predicted):
    """Return the confusion matrix counts for boolean predictions, in ``CONFUSION_CELLS`` order."""
    actual = labels == 1
    return [
        (actual & predicted).sum(),
        (~actual & predicted).sum(),
        (actual & ~predicted).sum(),
        (~actual & ~predicted).sum(),
    ]
