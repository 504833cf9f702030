"""Composable DataFrame transformations that compute metrics from subscription history."""
