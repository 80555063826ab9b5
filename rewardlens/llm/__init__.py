"""Operators that turn raw web text into training data: extraction, filtering, deduplication, mixing, encoding."""
