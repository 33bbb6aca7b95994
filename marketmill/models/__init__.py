"""Spark MLlib models for customer segmentation and for predicting late deliveries and negative reviews."""
