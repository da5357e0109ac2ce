"""Models trained on reviews, using Spark ML or plain aggregations."""
