"""Reports on input data, features, fraud patterns and logged scores."""
