"""Churn prediction with Spark ML: predictors, per-segment classifiers, model selection and campaigns."""
