"""Spark ML models for transit time, late delivery, churn and customer segmentation."""
