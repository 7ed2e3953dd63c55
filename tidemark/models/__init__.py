"""Regime models: a Gaussian mixture and a hidden Markov model for every panel.

Spark sorts each panel's rows into blocks of bounded size and joins them to model rows. Each task
processes many blocks in a vectorized batch, and all cross-block work is a join or an aggregation.
"""
