"""Statistical models that impute missing values and rank prospects."""
