"""Transform the wide raw table into six dimensions and a fact table with deterministic surrogate keys."""
