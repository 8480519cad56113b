"""Models trained on the shop's historical data.

Each model is fitted with Spark aggregations or MLlib and scored on held-out rows, so its output
can also be used for evaluation. All models are deterministic.
"""
