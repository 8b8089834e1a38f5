"""Adapters that transform external site exports into input features for the risk model."""
