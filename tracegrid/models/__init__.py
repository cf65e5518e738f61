"""Models fitted to the L0 series: trends, forecasts, gap imputation and fault scores."""
