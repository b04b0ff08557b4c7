"""Domain jobs: staging, entities, dimensions, facts, metrics, analyses and checks."""
