"""Distributed training, inference and adversarial evaluation for classifiers."""
