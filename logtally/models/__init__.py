"""Statistical models fitted on the logs: baselines, unit prices, forecasts and profiles.

Spark aggregates the requests into summaries of bounded size, and the models are fitted on those.
"""
