"""ML jobs on point-of-sale data: forecasting, imputation, segmentation and promotion effects."""
