"""DataFrame transformations, each implementing one cleaning, merging, auditing or evaluation step."""
