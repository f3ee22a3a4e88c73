"""Handwritten digit images: preprocessing, classifier training and batch inference with any model."""
