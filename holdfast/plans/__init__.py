"""Jobs that chain operators and models and store their results in a workspace."""
