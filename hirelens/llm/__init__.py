"""Operators that turn a raw web corpus into training data: chat formatting, HTML text
extraction, quality rules, deduplication, licence and URL scans, tokenising and packing."""
