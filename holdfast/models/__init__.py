"""Distributed training, inference and explainability for linear models and tree ensembles."""
