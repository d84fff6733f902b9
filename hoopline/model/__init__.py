"""Home-win prediction: Spark ML gradient-boosted trees, model selection and a linear baseline."""
