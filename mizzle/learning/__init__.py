"""Training, persistence, tracking and inference for rain models."""
