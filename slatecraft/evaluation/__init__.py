"""Ranking evaluation on the validation lists."""
