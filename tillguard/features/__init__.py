"""The model's eleven features, computed for stored transactions and incoming requests."""
