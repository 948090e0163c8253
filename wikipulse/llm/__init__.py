"""Operators that turn raw documents into training data: filters, deduplication, scoring, mixing and packing."""
