"""Reusable steps: bank dedup, accepted top-ups, join helpers, connected components, pairing."""
