"""Predictive models trained on the event log.

Models with a cutoff are trained only on events before it. Events are filtered first to prevent data
leakage into features or training labels. Actual outcomes are returned alongside the predictions,
so every run also serves as a backtest.
"""
