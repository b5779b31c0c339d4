"""Forecasters over tables of many daily series.

Baselines are pure DataFrame expressions.  Fitted models either train one
MLlib model across all series, or fit each series inside a grouped pandas
function: a series is one row per day, so a group is bounded by the calendar,
not by the data volume, and series spread over the cluster.
"""
