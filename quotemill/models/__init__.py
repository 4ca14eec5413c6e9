"""Forecasting models.

Spark builds the inputs, distributes the series across the cluster, and scores stored models with
column expressions. Only the iterative model fitting runs in numpy on the executors.
"""
