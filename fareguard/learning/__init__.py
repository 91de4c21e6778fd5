"""Feature pipelines and models, built on MLlib."""
