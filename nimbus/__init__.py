"""nimbus: a Spark-native pipeline for periodic city weather observations.

It lands fetched JSON responses as raw rows, flattens them into typed observations,
builds date, time and city dimensions, derives hourly and daily facts, adds a naive
short-range forecast, and records every load in an append-only run log.
"""
