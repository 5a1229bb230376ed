"""Machine learning models for cases that rule-based cleaning cannot resolve."""
