"""Reusable distributed operators: fused counts, top-k, session pairing, prefix sums, merges, models."""
