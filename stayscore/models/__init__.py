"""Feature encoding, training, scoring and explanation of churn models."""
