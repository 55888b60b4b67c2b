"""Statistical and ML models. Data on or after a model's cutoff is held out from training."""
