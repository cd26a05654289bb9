"""Scalar helpers: column-name rules and Column expressions shared by operators."""
