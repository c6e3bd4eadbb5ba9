"""Category, customer and product recommendation models trained on the star schema."""
