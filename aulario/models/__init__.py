"""Deterministic models for prediction, imputation and segmentation."""
