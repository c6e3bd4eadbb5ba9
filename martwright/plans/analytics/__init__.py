"""Additional star schema reports on sellers, stores, products and customers."""
