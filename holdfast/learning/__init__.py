"""Distributed training of linear classifiers over cached examples.

On a large table, training cost is driven by the number of passes over the data. Each pass is therefore shared by all
models in a job (grid points, folds, years, feature subsets), and logistic models use second-order steps, converging in
about five iterations. Task result size depends only on the size of the models, not on the size of the table.
"""
