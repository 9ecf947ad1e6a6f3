"""Preparation of training text: fingerprints, near duplicates, packing, scoring and filtering."""
