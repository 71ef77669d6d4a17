"""Training, inference and explainability for the logistic regression and gradient-boosted models."""
