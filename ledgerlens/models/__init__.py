"""Folds, feature scaling, classifiers, scoring and evaluation of loan models.

Training rows stay distributed; only model parameters and small aggregates
(bounded by the number of features, bins, folds or trees) reach the driver.
"""
