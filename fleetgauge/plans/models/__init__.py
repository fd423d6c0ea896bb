"""Plans for machine learning models and recommendations."""
