"""Analytic operators: plain functions from DataFrames (and column names) to DataFrames."""
