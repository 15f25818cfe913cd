"""Feature tables for delivery prediction, customer segmentation and route analysis, plus the feature registry."""
