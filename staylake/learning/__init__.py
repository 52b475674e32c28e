"""Spark ML models for fair prices, night pickup probability and market segments."""
