"""Conform each chain's sheets into one combined table of stock lines with store geography."""
