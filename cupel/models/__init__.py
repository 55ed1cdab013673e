"""Small, explainable models built on the Gold layer, fitted and scored on Spark and persisted."""
