"""Traffic and behaviour models. Training runs on Spark; only the weights are collected."""
