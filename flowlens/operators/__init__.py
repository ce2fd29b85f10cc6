"""DataFrame operators: flows, monitoring, evaluation, features and models."""
