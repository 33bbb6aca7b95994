"""Batch and streaming analytics for an online marketplace, on Apache Spark."""
