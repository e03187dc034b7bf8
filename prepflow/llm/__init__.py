"""Operators that turn raw text, vectors and chat logs into training data."""
