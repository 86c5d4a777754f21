"""Market basket analysis, graph analytics and models trained on order data."""
