"""Training, tuning, persistence and inference for gradient-boosted tree models of next-day demand."""
