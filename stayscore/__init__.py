"""Customer churn modelling on Apache Spark."""
