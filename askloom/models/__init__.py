"""Statistical models. Spark aggregates responses into bounded-size statistics, on which the models are fitted."""
