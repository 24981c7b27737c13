"""Training and inference for the prediction service's two recurrent networks, run in Spark tasks."""
