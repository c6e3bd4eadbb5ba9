"""Identity resolution: link the surrogate keys that attribute changes created for the same customer or firm."""
